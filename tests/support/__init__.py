"""Test data builders and simple brute-force reference implementations."""
