"""Sources: Parquet and catalog tables, JDBC databases and HTTP feeds."""
