"""Column expressions for HTTP request paths, referers and status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNAUTHORIZED = 401
NOT_FOUND = 404


def strip_query_string(path: Column | str) -> Column:
    """Return a path without its query string."""
    return F.substring_index(path, "?", 1)


def referring_page(referer: Column, site: str) -> Column:
    """Extract the page path from a referer on ``site``; return null for any other referer."""
    origin = site.rstrip("/")
    path = F.substr(referer, F.lit(len(origin) + 1))
    return F.when(referer.startswith(f"{origin}/"), strip_query_string(path))


def is_success(status_col: str = "access_code") -> Column:
    return F.col(status_col).between(200, 299)


def is_not_found(status_col: str = "access_code") -> Column:
    return F.col(status_col) == NOT_FOUND


def is_server_error(status_col: str = "access_code") -> Column:
    return F.col(status_col).between(500, 599)


def bytes_sent(size_col: str = "access_size") -> Column:
    """Return the response size, treating null and negative values as zero."""
    return F.greatest(size_col, F.lit(0))
