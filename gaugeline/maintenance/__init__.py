"""Batch maintenance jobs for the keyed table and the data lake."""
