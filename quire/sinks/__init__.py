"""Writers: text-line folders, Parquet tables, reports and JDBC tables."""
