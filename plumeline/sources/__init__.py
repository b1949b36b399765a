"""Readers and type conversion for Parquet, CSV, SQLite and archived JSON inputs."""
