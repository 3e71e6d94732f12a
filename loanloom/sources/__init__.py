"""I/O for CSV files, Parquet tables, external databases and shared scratch storage."""
