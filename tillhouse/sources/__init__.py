"""Data sources: CSV files, CSV record archives and folders of Parquet tables."""
