"""Writers: bucketed text and Parquet folders, message topics, JDBC tables, user code and exactly-once output."""
