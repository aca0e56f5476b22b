"""Wildcard matching for the dot-separated tags that collectors attach to records.

``*`` matches one non-empty segment. ``**`` matches zero or more segments, so
``debug.**`` matches both ``debug`` and ``debug.queue.retry``.
"""

import re

from pyspark.sql import Column


def tag_matches(tag: Column, pattern: str) -> Column:
    """Return whether each tag in a column fully matches the pattern."""
    return tag.rlike(rf"(?s)\A{_wildcard_to_regex(pattern)}\z")


def literal_tag_matches(tag: str, pattern: str) -> bool:
    """Return whether a literal tag fully matches the pattern."""
    return re.fullmatch(_wildcard_to_regex(pattern), tag, re.DOTALL) is not None


def _wildcard_to_regex(pattern: str) -> str:
    wildcards = {".**": r"(?:\..*)?", "**.": r"(?:.*\.)?", "**": ".*", "*": r"[^.]+"}
    parts = re.split(r"(\.\*\*|\*\*\.|\*\*|\*)", pattern)
    return "".join(wildcards.get(part) or re.escape(part) for part in parts)
