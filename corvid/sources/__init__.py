"""Readers and writers: text, delimited text, JSON, Parquet, catalog tables, JDBC and URIs."""
