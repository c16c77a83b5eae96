"""Incremental updates for silver and its derived tables."""
