"""Readers and writers: Parquet tables, text/CSV/JSON files, JDBC, the catalog and message logs."""
