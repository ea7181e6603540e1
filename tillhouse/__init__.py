"""A Spark medallion warehouse (bronze, silver, gold) for retail sessions and promotion effects."""

__version__ = "0.1.0"
