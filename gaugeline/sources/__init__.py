"""Data sources: topics, log directories and recorded tables."""
