"""Sources: relational stores (JDBC or catalog tables), JSON records and document exports, Parquet tables and HTTP fetches."""
