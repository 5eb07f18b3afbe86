"""candlewick: market-tick analytics on Spark, in batch and as streams."""

__version__ = "0.1.0"
