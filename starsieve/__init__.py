"""Transform raw files and fetched pages into validated star schemas and reports with Spark."""

__version__ = "0.1.0"
