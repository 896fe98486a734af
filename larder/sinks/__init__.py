"""Sinks: the Parquet lake, catalog (warehouse) tables, JDBC and JSON landing."""
