"""Reading and writing tables: Parquet, CSV (plain or gzip) and text lines."""
