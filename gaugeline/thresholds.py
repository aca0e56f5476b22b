"""Default alert windows and thresholds for jobs and reports."""

from gaugeline.operators.windows import TimeWindowSpec

# Alert when a host's mean over a sliding window exceeds a threshold.
METRIC_WINDOWS = TimeWindowSpec(
    size="2 minutes", slide="1 minute", lateness="3 minutes"
)
DISK_WRITE_THRESHOLD = 1_000_000.0
CPU_THRESHOLD = 50.0

# Alert when a client's 404 count for one path exceeds the threshold within a tumbling window.
ACCESS_WINDOWS = TimeWindowSpec(size="1 minute", lateness="2 minutes")
NOT_FOUND_THRESHOLD = 2
