"""Restartable streaming jobs that incrementally update a stored table.

Jobs stop after processing all available data. Those that accept ``every`` can instead run
continuously at that trigger interval.
"""
