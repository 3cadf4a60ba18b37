"""Readers and writers: Parquet collections, report files, JDBC tables, report and snapshot sinks."""
