"""Pluggable tokenizers, embedders and chat models."""
