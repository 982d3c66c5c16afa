"""Readers and writers: Parquet tables, JSON Lines dump files, JDBC tables."""
