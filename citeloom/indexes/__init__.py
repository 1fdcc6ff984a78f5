"""Persistent vector indexes that can be reopened, searched and updated across sessions."""
