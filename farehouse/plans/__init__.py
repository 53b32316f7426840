"""Scheduled jobs for loading, upserts, data exploration and reporting."""
