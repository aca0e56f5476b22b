"""Models that are trained on the logs, saved, and reloaded to score new rows."""
