"""Retrieval quality metrics, index health checks and document usage reports."""
