"""Idempotent sinks that apply each batch exactly once, even if the write is retried."""
