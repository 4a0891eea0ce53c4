"""Readers and writers: Parquet source tables, delimited text, JDBC and PNG decoding."""
