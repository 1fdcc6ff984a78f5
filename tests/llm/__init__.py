"""Corpus preparation tests. All texts built by these tests are synthetic."""
