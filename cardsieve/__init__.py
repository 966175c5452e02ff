"""Card and payment fraud analytics on Apache Spark: from raw files to live scores."""

__version__ = "0.1.0"
