"""The gold layer: business aggregates over the current silver rows."""
