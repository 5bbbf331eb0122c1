"""Readers and writers for Parquet directories, database tables and Excel workbooks."""
