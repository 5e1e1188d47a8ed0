"""Spark sources and sinks: files, incoming feeds, images, inline rows, tables and views."""
