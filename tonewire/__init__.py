"""Sentiment analysis of news headlines on Spark: ingest, train, score and report."""

__version__ = "0.1.0"
