"""Shared test helpers: row builders, synthetic tables and reference implementations."""
