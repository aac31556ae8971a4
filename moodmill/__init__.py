"""Review sentiment analytics on Spark, from rating ingestion to classifier tuning and comparison."""

__version__ = "0.1.0"
