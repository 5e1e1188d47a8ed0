"""Versioned Parquet tables: merges, deletes, updates, time travel and rollback as plain Spark jobs."""
