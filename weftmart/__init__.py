"""A sales and stock data warehouse on Spark, from report ingestion to dashboards and models."""

__version__ = "0.1.0"
