"""Bronze layer: raw records with lineage metadata, and a quarantine for invalid records."""
