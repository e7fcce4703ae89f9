"""Readers and writers: Parquet tables, CSV, zip archives, warehouse tables and job outputs."""
