"""Operators that turn a corpus into training data: filtering, deduplication, mixing, tokenization and search."""
