"""Reports wired to tables: each function takes ``(spark, tables_dir)``."""
