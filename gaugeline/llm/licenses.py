"""License notice detection: MinHash LSH finds candidates, and shingle containment verifies them.

Each text is split into overlapping windows of shingles, and each template into segments short
enough to fit entirely in one window. If a text contains a given fraction of a template, some window
contains at least that fraction of some segment. This gives a lower bound on their Jaccard
similarity, and each segment uses the most rows per band that still meet the target collision
probability at that bound.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.corpus import IDENTITY_COLUMNS, identity_columns, select_texts
from gaugeline.llm.license_notices import LICENSE_NOTICES

MAX_TEMPLATE_CHARS = 200_000

_SHINGLE_WORDS = 3
# Window size, stride and segment size are measured in shingles.
_WINDOW, _STRIDE = 8, 4
_SEGMENT_SIZE = _WINDOW - _STRIDE + 1

_DOCUMENT_KEYS = ["doc_id", *IDENTITY_COLUMNS]


def find_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    num_hashes: int = 96,
) -> DataFrame:
    """Return one row per document and detected license.

    Each row has ``doc_id``, ``license``, the exact ``containment`` (the fraction of the template's
    three-word shingles found), and the match's ``start_word`` and ``end_word`` (exclusive).
    Case and punctuation are ignored. Overlaps are resolved in favor of the highest score (matched
    minus missing shingles), and a suppressed match does not suppress others. The best remaining
    match is reported for each license, with ties broken by earliest position. ``notices`` is
    limited to ``MAX_TEMPLATE_CHARS`` characters because its index is broadcast.

    Texts are searched in full. Null texts, empty texts and texts without a notice produce no rows.
    Matches from duplicate rows are deduplicated, and null ids are preserved.
    """
    sizes = range(1, _SEGMENT_SIZE + 1)
    band_sizes = [
        rows_per_band(size, min_containment, miss_probability, num_hashes)
        for size in sizes
    ]
    templates = _build_templates(documents.sparkSession, notices)

    windows = _compute_window_signatures(documents, templates, num_hashes)
    keys = F.concat(
        *(
            _band_keys(F.lit(band_size), num_hashes)
            for band_size in sorted(set(band_sizes))
        )
    )
    index = F.broadcast(_build_band_index(templates, band_sizes, num_hashes))
    collisions = windows.withColumn("band", F.explode(keys)).join(index, "band")
    return _select_best_matches(
        _verify_candidates(collisions, templates, min_containment)
    )


def rows_per_band(
    segment_size: int, min_containment: float, miss_probability: float, num_hashes: int
) -> int:
    """Return the largest LSH band size whose false negative rate is within ``miss_probability``."""
    min_overlap = max(1, math.ceil(round(min_containment * segment_size, 9)))
    similarity = min_overlap / (_WINDOW + segment_size - min_overlap)
    for band_size in range(num_hashes, 0, -1):
        if (1 - similarity**band_size) ** (num_hashes // band_size) <= miss_probability:
            return band_size
    raise ValueError(f"{num_hashes} hashes cannot keep misses below {miss_probability}")


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [(name, text) for name, texts in notices.items() for text in texts]
    if not 0 < sum(len(text) for _, text in entries) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"notices must have between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    pairs = F.array(*(F.array(F.lit(name), F.lit(text)) for name, text in entries))
    return (
        spark.tvf.posexplode(pairs)
        .selectExpr("pos AS template", "col[0] AS license", "col[1] AS text")
        .select("template", "license", _words().alias("words"))
        .filter(F.size("words") >= _SHINGLE_WORDS)
        # Maximum distance a match may extend from a window, allowing for some inserted words.
        .withColumn("reach", F.ceil(1.25 * F.size("words")).cast("int"))
    )


def _build_band_index(
    templates: DataFrame, band_sizes: list[int], num_hashes: int
) -> DataFrame:
    """Return the LSH ``band`` keys of every template's segments."""
    starts = F.sequence(F.lit(1), F.size("all_hashes"), F.lit(_SEGMENT_SIZE))
    segments = F.transform(
        starts, lambda start: F.slice("all_hashes", start, _SEGMENT_SIZE)
    )
    band_size = F.element_at(F.lit(band_sizes), F.size(F.array_distinct("hashes")))
    return (
        templates.withColumn("all_hashes", _shingle_hashes(F.col("words")))
        .withColumn("hashes", F.explode(segments))
        .withColumns({"signature": _minhash_signature(num_hashes), "rows": band_size})
        .select(
            "template",
            "reach",
            F.explode(_band_keys(F.col("rows"), num_hashes)).alias("band"),
        )
        .distinct()
    )


def _compute_window_signatures(
    documents: DataFrame, templates: DataFrame, num_hashes: int
) -> DataFrame:
    """Return each window's ``signature`` and its ``nearby`` words, starting at ``nearby_start``.

    Windows that share no shingle with any template are skipped, as they cannot collide in any band.
    """
    words = F.col("words")
    start = F.col("window_start")
    template_rows = templates.select(
        _shingle_hashes(words).alias("hashes"), "reach"
    ).collect()
    template_hashes = sorted(
        {value for template in template_rows for value in template.hashes}
    )
    max_reach = max((template.reach for template in template_rows), default=0)

    def get_window_starts(shingle_pos: Column) -> Column:
        last_start = shingle_pos - shingle_pos % _STRIDE
        return F.sequence(
            F.greatest(last_start + _STRIDE - _WINDOW, F.lit(0)),
            last_start,
            F.lit(_STRIDE),
        )

    hits = F.filter(
        _shingle_starts(words),
        lambda pos: _shingle_hash(words, pos).isin(template_hashes),
    )
    starts = F.array_distinct(F.flatten(F.transform(hits, get_window_starts)))
    nearby_start = F.greatest(start - max_reach, F.lit(0))
    return (
        select_texts(documents, *identity_columns())
        .select(*_DOCUMENT_KEYS, _words().alias("words"))
        .withColumn("window_start", F.explode(starts))
        .select(
            *_DOCUMENT_KEYS,
            start,
            F.slice(words, start + 1, _WINDOW + _SHINGLE_WORDS - 1).alias("window"),
            nearby_start.alias("nearby_start"),
            F.slice(words, nearby_start + 1, _WINDOW + 2 * max_reach).alias("nearby"),
        )
        .withColumn("hashes", _shingle_hashes(F.col("window")))
        .withColumn("signature", _minhash_signature(num_hashes))
    )


def _verify_candidates(
    collisions: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Compare each candidate template's shingles, as strings, with those around the window."""

    def min_prefix_length(column: str) -> Column:
        return F.array_max(
            F.transform("wanted", lambda shingle: F.array_position(column, shingle))
        )

    reach = F.col("reach")
    start = F.greatest(F.col("window_start") - F.col("reach"), F.lit(0))
    context = F.slice("nearby", start - F.col("nearby_start") + 1, _WINDOW + 2 * reach)
    candidates = collisions.select(
        *_DOCUMENT_KEYS,
        "template",
        start.alias("first"),
        F.array_join(context, " ").alias("around"),
    ).distinct()

    shingles = F.array_distinct(_shingles(F.col("words"))).alias("wanted")
    num_matched = F.size(F.array_intersect("wanted", "seen"))
    num_shingles = F.size("wanted")
    return (
        candidates.join(
            F.broadcast(templates.select("template", "license", shingles)), "template"
        )
        .withColumn("around", F.split("around", " "))
        # Explode a one-element array so the filter below does not recompute the shingles.
        .withColumn("seen", F.explode(F.array(_shingles(F.col("around")))))
        .filter(num_matched / num_shingles >= min_containment)
        # Scan backwards from the match's end so its start is not placed in a similar notice just
        # before it.
        .withColumn("last", min_prefix_length("seen"))
        .withColumn("backwards", F.reverse(F.slice("seen", 1, F.col("last"))))
        .select(
            *_DOCUMENT_KEYS,
            "license",
            (2 * num_matched - num_shingles).alias("merit"),
            (num_matched / num_shingles).alias("containment"),
            (F.col("first") + F.col("last") - min_prefix_length("backwards")).alias(
                "start_word"
            ),
            (F.col("first") + F.col("last") - 1 + _SHINGLE_WORDS).alias("end_word"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Resolve overlaps among all matches, then keep the best one per document and license."""
    match_columns = ["start_word", "end_word", "containment", "license"]
    match = F.struct((-F.col("merit")).alias("demerit"), *match_columns)
    return (
        _group_overlapping_matches(matches)
        .groupBy(*_DOCUMENT_KEYS, "passage")
        .agg(F.collect_set(match).alias("matches"))
        .select(
            *_DOCUMENT_KEYS,
            F.explode(_suppress_overlaps(F.col("matches"))).alias("match"),
        )
        .groupBy(*_DOCUMENT_KEYS, "match.license")
        .agg(F.min("match").alias("best"))
        .select(
            "doc_id", "license", "best.containment", "best.start_word", "best.end_word"
        )
    )


def _group_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Assign a ``passage`` id to each group of transitively overlapping matches in a document.

    Only matches in the same group can suppress each other.
    """
    window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", F.col("start_word") >= prev_max_end)
    return flagged.withColumn("passage", F.count_if("opens").over(window))


def _suppress_overlaps(matches: Column) -> Column:
    """Apply non-maximum suppression: drop matches that overlap a higher-scoring selected match."""

    def overlaps(left: Column, right: Column) -> Column:
        return (left["start_word"] < right["end_word"]) & (
            right["start_word"] < left["end_word"]
        )

    def add_non_overlapping(acc: Column, neg_score: Column) -> Column:
        tied = F.filter(matches, lambda match: match["demerit"] == neg_score)
        selected = F.filter(
            tied, lambda match: ~F.exists(acc, lambda other: overlaps(match, other))
        )
        return F.concat(acc, selected)

    neg_scores = F.array_sort(F.array_distinct(matches["demerit"]))
    return F.aggregate(neg_scores, F.slice(matches, 1, 0), add_non_overlapping)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_starts(words: Column) -> Column:
    last_start = F.size(words) - _SHINGLE_WORDS
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _shingle_hash(words: Column, start: Column) -> Column:
    return F.xxhash64(*(words[start + offset] for offset in range(_SHINGLE_WORDS)))


def _shingle_hashes(words: Column) -> Column:
    return F.transform(
        _shingle_starts(words), lambda start: _shingle_hash(words, start)
    )


def _shingles(words: Column) -> Column:
    return F.transform(
        _shingle_starts(words),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(_SHINGLE_WORDS))
        ),
    )


def _minhash_signature(num_hashes: int) -> Column:
    """Return the MinHash signature of the ``hashes`` column."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        lambda seed: F.array_min(
            F.transform("hashes", lambda value: F.xxhash64(value, seed))
        ),
    )


def _band_keys(band_size: Column, num_hashes: int) -> Column:
    """Return an LSH key for each band of ``band_size`` values in the ``signature`` column."""
    return F.transform(
        F.sequence(F.lit(1), num_hashes + 1 - band_size, band_size),
        lambda start: F.xxhash64(
            band_size, start, F.slice("signature", start, band_size)
        ),
    )
