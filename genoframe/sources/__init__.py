"""Schemas, readers, writers and conversions between the source and analysis schemas."""
