from logfold.sources import tables


def _add(stored, load):
    if stored is None:
        return load
    both = stored.unionByName(load)
    return both.groupBy("k").sum("n").withColumnRenamed("sum(n)", "n")


def test_merges_apply_once_and_keep_earlier_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    second = spark.createDataFrame([("a", 10), ("c", 5)], "k string, n bigint")
    assert tables.current(spark, root) is None
    tables.merge(spark, root, first, "load-0001", _add)
    after = {r.k: r.n for r in tables.merge(spark, root, second, "load-0002", _add).collect()}
    again = {r.k: r.n for r in tables.merge(spark, root, second, "load-0002", _add).collect()}
    assert after == again == {"a": 11, "b": 2, "c": 5}
    assert tables.before(spark, root, "load-0001") is None
    assert {r.k: r.n for r in tables.before(spark, root, "load-0002").collect()} == {"a": 1, "b": 2}
    assert {r.k: r.n for r in tables.before(spark, root, "load-0003").collect()} == after


def test_an_unrecorded_version_is_ignored(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1)], "k string, n bigint")
    tables.merge(spark, root, first, "load-0001", _add)
    # A version folder written by a merge that stopped before recording its load.
    first.write.parquet(f"{root}/v2-unrecorded")
    assert {r.k: r.n for r in tables.current(spark, root).collect()} == {"a": 1}
    redo = tables.merge(spark, root, first, "load-0002", _add)
    assert {r.k: r.n for r in redo.collect()} == {"a": 2}
