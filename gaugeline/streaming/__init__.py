"""Structured Streaming jobs.

Each ``start_*`` function takes its input streams, the :class:`~.run.RunOptions` and the locations
of its outputs, and returns the running query.
"""
