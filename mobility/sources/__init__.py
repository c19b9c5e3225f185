"""Readers and writers for input tables, monthly files, CSV, JDBC and the Parquet warehouse."""
