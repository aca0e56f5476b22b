"""As-of join of events to the state that was valid at their event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import period_index, add_seconds
from gaugeline.operators.groups import null_safe_join
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    max_age: int,
) -> DataFrame:
    """Left-join each event to its key's latest state that is at most ``max_age`` seconds old.

    ``states`` has one row per key and whole second. Each state is valid until it is superseded or
    expires, and is joined on the roughly two time buckets that this interval overlaps. Events are
    thus compared with few states and never sorted by time, and a hot key is spread across buckets.
    """
    next_state_frame = {"_next": RangeAggregate(F.min(state_time), 1, max_age)}
    valid_until = F.coalesce(add_seconds("_next", -1), add_seconds(state_time, max_age))
    buckets = F.sequence(
        period_index(state_time, max_age), period_index("_until", max_age)
    )
    bucketed_states = (
        with_range_aggregates(
            states.dropna(subset=list(keys)), keys, state_time, next_state_frame
        )
        .withColumn("_until", valid_until)
        .withColumn("_slot", F.explode(buckets))
    )
    bucketed_events = events.withColumn("_slot", period_index(event_time, max_age))
    in_validity_range = F.col(event_time).between(F.col(state_time), F.col("_until"))
    joined_df = null_safe_join(
        bucketed_events, bucketed_states, [*keys, "_slot"], "left", in_validity_range
    )
    return joined_df.drop("_slot", "_next", "_until")
