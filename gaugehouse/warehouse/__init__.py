"""Warehouse tables, backed by Parquet files or a database, and their maintenance."""
