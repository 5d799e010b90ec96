"""Maintenance of versioned tables: compaction, clustering, retention, clones and statistics."""
