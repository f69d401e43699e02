"""Readers and writers for input tables, CSV files, Parquet datasets, the catalog and JDBC."""
