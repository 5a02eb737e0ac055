"""Flight delay analytics on Spark: raw file ingestion, model training and itinerary scoring."""

__version__ = "0.1.0"
