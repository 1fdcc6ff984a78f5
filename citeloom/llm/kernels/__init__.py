"""The array code that tasks run on one bounded block of rows at a time."""
