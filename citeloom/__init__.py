"""Search a document collection and answer questions from it, with citations, on Apache Spark."""

__version__ = "0.1.0"
