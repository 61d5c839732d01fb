"""Readers and writers for the paginated API, CSV files, Parquet zones and catalog tables."""
