"""Data sources: export files, their lines and records, and previously received typed tables."""
