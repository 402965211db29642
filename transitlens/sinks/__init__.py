"""Writers: landed snapshot documents, partitioned Parquet, JDBC, upserts."""
