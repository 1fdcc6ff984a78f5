"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)``."""
