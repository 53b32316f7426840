"""The analytics layer: business views over the star schema, and dashboard tables."""
