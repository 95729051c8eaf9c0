"""Integrity checks for the declared constraints, which Parquet does not enforce."""
