"""Weighted source mixing with Pfair scheduling (Baruah et al., 1996).

Each source is split into blocks of documents, and one block is scheduled per slot. For a source
with share ``w``, block ``j`` is released at slot ``floor(j / w)`` and is due before
``ceil((j + 1) / w)``. Scheduling the released block with the earliest deadline meets all deadlines,
so after any number of slots every source is less than one block away from its target share.

With integer weights the schedule is periodic, and the period is their sum. Only one period is
simulated slot by slot; each document's slot is then computed arithmetically. Sources of equal
weight form a *tier*: they share deadlines and are scheduled round-robin, so each tier needs only
one counter regardless of its size.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.corpus import row_struct
from gaugeline.operators.groups import null_safe_join, alias_columns
from gaugeline.operators.sequences import (
    with_balanced_blocks,
    with_preceding_aggregates,
)
from gaugeline.session import materialize

MAX_RESOLUTION = 20_000
BLOCK_SIZE = 4
MAX_SHORTFALL = 0.05
SMALL_SOURCE_THRESHOLD = 0.01

_SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)
_MAX_BROADCAST_SLOTS = 20_000
_NUM_SALTS = 1024
# Exhaustion weights are scaled to integers so their sums do not depend on summation order.
_EXHAUSTION_WEIGHT_SCALE = 1 << 20
# The integers from 1 to this value sum to less than MAX_RESOLUTION.
_SAFE_WEIGHT = isqrt(2 * MAX_RESOLUTION) - 1


def compute_temperature_weights(
    documents: DataFrame, temperature: float = 2.0, resolution: int = 1000
) -> DataFrame:
    """Weight each ``source`` by ``size ** (1 / temperature)`` to downweight large sources.

    The weights are positive integers that sum to about ``resolution``, or to about the number of
    sources if that is greater.
    """
    raw_weight = F.round(F.pow(F.count("*"), 1 / temperature) * resolution).cast("long")
    sources = materialize(documents.groupBy("source").agg(raw_weight.alias("mass")))
    max_divisor = F.greatest(F.sum("mass") / F.count("*"), F.max("mass") / _SAFE_WEIGHT)
    divisor = sources.agg(F.least(F.sum("mass") / resolution, max_divisor)).scalar()
    weight = F.greatest(F.round(F.col("mass") / divisor).cast("long"), F.lit(1))
    return sources.select("source", weight.alias("weight"))


def schedule_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    shortfall: float = MAX_SHORTFALL,
) -> DataFrame:
    """Assign each row a position in the mixture defined by ``weights`` (``source``, ``weight``).

    Adds the source's share as ``weight``; the row's ``block`` with its ``release``, ``deadline``
    and ``slot``; a unique sort key, ``position``; and ``in_mix``. Input columns with these names
    are replaced. An exhausted source leaves its slots empty, so the others keep their relative
    proportions. ``in_mix`` becomes false once exhausted sources account for more than ``shortfall``
    of the weight.

    Small sources are mixed in but excluded from that check, so they never end the mix. A source is
    small if its size is below ``SMALL_SOURCE_THRESHOLD`` times the document-weighted mean source
    size. A weight of one may have been rounded up from near zero, so its contribution is capped at
    the source's share of the documents. A source that alone exceeds ``shortfall`` of the weight
    always counts in full.

    The number of sources is unlimited. Weights must be integers whose distinct values sum to at
    most ``MAX_RESOLUTION``. Multiple weights for one source are summed, and weights for sources
    without documents are ignored. Null is treated as a regular source. Rows of a source without a
    positive weight have no slot and are excluded from the mix. Within a source, rows are ordered by
    a hash of the id; duplicate rows and null ids each get their own position. Deadline ties are
    broken by higher weight, then by source sort order. Empty input produces no rows.
    """
    scheduled = _build_schedule(
        documents.drop(*_SCHEDULE_COLUMNS), weights, block_size, shortfall
    )
    return scheduled.select("row.*", *_SCHEDULE_COLUMNS)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    shortfall: float = MAX_SHORTFALL,
) -> DataFrame:
    """Return the rows :func:`schedule_sources` marks ``in_mix``, unchanged, in schedule order."""
    scheduled = _build_schedule(documents, weights, block_size, shortfall)
    return scheduled.filter("in_mix").orderBy("position").select("row.*")


def _build_schedule(
    documents: DataFrame, weights: DataFrame, block_size: int, shortfall: float
) -> DataFrame:
    if block_size < 1 or not 0 <= shortfall < 1:
        raise ValueError(
            "block_size must be positive, and shortfall at least 0 and below 1"
        )
    sources, period = _get_weighted_sources(documents, weights)
    num_blocks = _integer_divide(F.col("size") + block_size - 1, F.lit(block_size))
    plan = materialize(
        _schedule_period(sources, period).withColumn("blocks", num_blocks)
    )

    sort_hash = F.coalesce(
        F.when(F.isnotnull("doc_id"), F.xxhash64("doc_id")), _row_hash()
    )
    hashed = documents.select(row_struct(), "source", "doc_id").select(
        "row", "source", sort_hash.alias("draw"), _row_hash().alias("tie")
    )
    # Compute row numbers over a few hash ranges per task, regardless of the source's size.
    hash_range = F.shiftright(
        "draw", 64 - (4 * _get_shuffle_partitions(documents)).bit_length()
    )
    aggregates = {"earlier": (F.sum, F.lit(1))}
    numbered = with_preceding_aggregates(
        hashed, ["source"], ["draw", "tie"], hash_range, aggregates
    )

    row_index = F.zeroifnull("earlier")
    weight = F.col("weight")
    block = _integer_divide(row_index, F.lit(block_size))
    slot = _slot(block, period)
    columns = {
        "weight": weight / period,
        "block": block,
        "release": _release_slot(block, weight, period),
        "deadline": _deadline_slot(block, weight, period),
        "slot": slot,
        "position": slot * block_size + row_index % block_size,
        "in_mix": F.coalesce(
            slot < _cutoff_slot(plan, period, shortfall), F.lit(False)
        ),
    }
    return _join_plan(numbered, block, plan, period).select(
        "row", *alias_columns(columns)
    )


def _join_plan(df: DataFrame, block: Column, plan: DataFrame, period: int) -> DataFrame:
    """Left-join each row to its source's plan.

    The plan holds one value per slot in the period, so short periods use a broadcast join and long
    ones use a salted sort-merge join.
    """
    if period <= _MAX_BROADCAST_SLOTS:
        return null_safe_join(df, F.broadcast(plan), ["source"], "left")
    salts = F.sequence(F.lit(0), F.least("blocks", F.lit(_NUM_SALTS)) - 1)
    salted_plan = plan.withColumn("salt", F.explode(salts)).hint("merge")
    salted_df = df.withColumn("salt", block % _NUM_SALTS)
    return null_safe_join(salted_df, salted_plan, ["source", "salt"], "left")


def _row_hash() -> Column:
    return F.xxhash64(F.col("row").cast("string"))


def _get_weighted_sources(
    documents: DataFrame, weights: DataFrame
) -> tuple[DataFrame, int]:
    """Return the sources with ``weight``, ``size`` and ``seat`` (index in tier), and the period."""
    if not weights.schema["weight"].dataType.simpleString().endswith("int"):
        raise TypeError("weights must be whole numbers, such as parts per thousand")
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = documents.groupBy("source").agg(F.count("*").alias("size"))
    sources = with_balanced_blocks(
        null_safe_join(source_weights, sizes, ["source"]), ["source"]
    )
    period, resolution = sources.agg(F.sum("weight"), F.sum_distinct("weight")).first()
    if resolution and resolution > MAX_RESOLUTION:
        raise ValueError(
            f"the different weights add up to {resolution}; scale them to at most {MAX_RESOLUTION}"
        )
    aggregates = {"seat": (F.sum, F.lit(1))}
    numbered = with_preceding_aggregates(
        sources, ["weight"], ["source"], F.col("block"), aggregates
    )
    return numbered.withColumn("seat", F.zeroifnull("seat")).drop("block"), period or 1


def _schedule_period(sources: DataFrame, period: int) -> DataFrame:
    """Run earliest-deadline-first scheduling for one period and add each source's ``slots``.

    A first pass records only the tier counters at the start of each segment of slots. The segments
    are then replayed in parallel, so no task holds the whole period.
    """
    tiers = sources.groupBy("weight").agg(F.count("*").alias("seats"))
    sorted_tiers = F.sort_array(F.collect_list(F.struct("weight", "seats")), asc=False)
    zero = F.lit(0).cast("long")
    initial_state = (
        tiers.agg(sorted_tiers.alias("tiers"))
        .filter(F.size("tiers") > 0)
        .withColumns({"slot": zero, "served": F.array_repeat(zero, F.size("tiers"))})
    )
    segment_size = isqrt(period)
    snapshots = _simulate_slots(
        initial_state, period, segment_size, period
    ).repartition(_get_shuffle_partitions(sources), "slot")
    states = _simulate_slots(snapshots, segment_size, 1, period)

    tier = F.get("tiers", "winner")
    counter = F.get("served", "winner")
    slot_assignments = (
        states.withColumn(
            "winner", _earliest_deadline_tier(F.col("served"), F.col("slot"), period)
        )
        .groupBy(
            tier["weight"].alias("weight"), (counter % tier["seats"]).alias("seat")
        )
        .agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )
    return sources.join(slot_assignments, ["weight", "seat"])


def _simulate_slots(
    states: DataFrame, num_slots: int, stride: int, period: int
) -> DataFrame:
    """Advance each state by ``num_slots`` slots, returning the state before every ``stride``-th."""

    def schedule_slot(counters: Column, slot: Column) -> Column:
        def increment_counter(selected: Column) -> Column:
            return F.transform(
                counters, lambda count, tier: count + (tier == selected).cast("int")
            )

        # Wrap the selected tier in a one-element array so it is evaluated only once.
        return F.transform(
            F.array(_earliest_deadline_tier(counters, slot, period)), increment_counter
        )[0]

    def append_next_state(history: Column, slot: Column) -> Column:
        next_state = F.aggregate(
            F.sequence(slot, slot + stride - 1),
            F.element_at(history, -1),
            schedule_slot,
        )
        return F.concat(history, F.array(next_state))

    starts = F.sequence(
        "slot", F.least(F.col("slot") + num_slots, F.lit(period)) - 1, F.lit(stride)
    )
    history = F.slice(
        F.aggregate(starts, F.array("served"), append_next_state), 1, F.size(starts)
    )
    snapshots = F.arrays_zip(starts.alias("slot"), history.alias("served"))
    return states.select("tiers", F.inline(snapshots))


def _earliest_deadline_tier(counters: Column, slot: Column, period: int) -> Column:
    """Return the index of the tier whose next block is released and has the earliest deadline."""

    def get_priority(tier: Column, index: Column) -> Column:
        block = _integer_divide(counters[index], tier["seats"])
        weight = tier["weight"]
        priority = F.struct(_deadline_slot(block, weight, period), index.alias("index"))
        return F.when(_release_slot(block, weight, period) <= slot, priority)

    return F.array_min(F.transform("tiers", get_priority))["index"]


def _cutoff_slot(plan: DataFrame, period: int, shortfall: float) -> Column:
    """Return the first slot where exhausted sources hold over ``shortfall`` of exhaustion weight."""
    weight = F.col("stake")
    end_slot = _slot(F.col("blocks"), period)
    end_slots = plan.select(
        _exhaustion_weight(plan, period, shortfall).alias("stake"),
        end_slot.alias("end"),
    )
    threshold = shortfall * end_slots.agg(F.sum(weight)).scalar()
    # End slots are unique, so each slot range contains a bounded number of sources.
    cumulative = with_preceding_aggregates(
        end_slots, [], ["end"], F.shiftright("end", 16), {"gone": (F.sum, weight)}
    )
    return (
        cumulative.filter(F.zeroifnull("gone") + weight > threshold)
        .agg(F.min("end"))
        .scalar()
    )


def _exhaustion_weight(plan: DataFrame, period: int, shortfall: float) -> Column:
    """Return the scaled weight that a source contributes to the cutoff once it is exhausted."""
    weight = F.col("weight")
    size = F.col("size").cast("decimal(18, 0)")
    total_size, weighted_mean_size = plan.agg(
        F.sum(size), F.sum(size * size) / F.sum(size)
    ).first()
    effective_weight = (
        F.when(weight > shortfall * period, weight)
        .when(size < SMALL_SOURCE_THRESHOLD * F.lit(weighted_mean_size), 0)
        .when(
            weight == 1,
            F.least(weight, size.cast("double") * period / F.lit(total_size)),
        )
        .otherwise(weight)
    )
    return F.ceil(effective_weight * _EXHAUSTION_WEIGHT_SCALE)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slot(block: Column, period: int) -> Column:
    weight = F.col("weight")
    return _integer_divide(block, weight) * period + F.get(
        "slots", (block % weight).cast("int")
    )


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _integer_divide(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _integer_divide((block + 1) * period + weight - 1, weight)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend.cast("long"), divisor.cast("long"))
