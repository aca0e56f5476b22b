"""Plan lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    access_alerts,
    ingest,
    learning,
    metric_alerts,
    metrics,
    pages,
    quality,
    sensors,
    storing,
    traffic,
)

Plan = Callable[[SparkSession, str], DataFrame]

_JOBS = (ingest, storing, metric_alerts, access_alerts)
_ANALYSES = (metrics, traffic, pages, sensors, quality, learning)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (*_JOBS, *_ANALYSES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
