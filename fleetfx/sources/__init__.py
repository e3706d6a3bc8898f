"""Readers and writers: parquet tables, incident CSV, JSON snapshots, JDBC, HTTP feeds."""
