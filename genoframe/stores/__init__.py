"""Persistent Parquet tables that support region queries or incremental updates."""
