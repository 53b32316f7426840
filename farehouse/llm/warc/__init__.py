"""WARC (ISO 28500) web archive support: records, a Spark data source and page archiving."""
