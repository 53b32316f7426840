"""Data profiling of records as received, before any deduplication or cleaning."""
