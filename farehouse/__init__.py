"""A ride-hailing data warehouse on Spark that builds a star schema and reports from JSON exports."""

__version__ = "0.1.0"
