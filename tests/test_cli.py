import pyarrow.parquet as pq

from logfold.__main__ import available_jobs, main
from logfold.plans import choices


def test_jobs_are_listed():
    found = available_jobs()
    assert {"word_count", "favourite_count", "account_balance", "word_count_stream"} <= set(found)


def test_a_job_runs_and_writes_parquet(spark, given_tables, tmp_path):
    out = str(tmp_path / "out")
    main(["favourite_count", given_tables, out])
    got = {r["colour"]: r["cnt"] for r in pq.read_table(out).to_pylist()}
    assert got == {r.colour: r.cnt for r in choices.favourite_count(spark, given_tables).collect()}
