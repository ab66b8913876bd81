"""Ready-made jobs. Each takes ``(spark, tables_dir)``, reads the log tables
it needs from that folder of Parquet tables and returns a DataFrame."""
