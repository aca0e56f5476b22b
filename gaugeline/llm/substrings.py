"""Exact word-level substring deduplication using suffix automata.

The corpus is matched against itself. It is split into reference shards of bounded size, and each
shard is sent to the tasks that need it. Those tasks stream text through the shard's automaton to
compute matching statistics.

Streaming every document through every shard would be quadratic, so text is sharded by content.
The *anchor* of a window of words is its minimum n-gram hash (winnowing; Schleimer et al., 2003),
and a *passage* is a sequence of consecutive windows with the same anchor. Identical windows have
the same anchor, so a passage is matched only against its anchor's shard, and is skipped if the
anchor is unique. Hashes are only used for partitioning. Matching compares the words themselves,
so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    WHITESPACE_SPLIT_CLASSES,
    Tokens,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from gaugeline.llm.corpus import (
    IDENTITY_COLUMNS,
    shuffle_cleanup,
    identity_columns,
    get_partition_count,
    select_texts,
)
from gaugeline.llm.suffix_automaton import SuffixAutomaton
from gaugeline.operators.groups import alias_columns
from gaugeline.session import materialize, release

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "start"]
_ANCHOR_OCCURRENCES_SCHEMA = "holder long, anchor long"
_PASSAGES_SCHEMA = "place long, version long, start long, anchor long, text binary"
_SPANS_SCHEMA = "place long, version long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string,"
    " removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ShardingSettings:
    """The number of passages per automaton, and the number each task streams through it.

    These bound each task's memory and run time without affecting the result.
    """

    reference_passages: int = 4_000
    streamed_passages: int = 6_000


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 20,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove every substring of at least ``min_words`` words that also starts earlier.

    Earlier means in a document with a lower id, or at a lower offset in the same document. Matches
    are computed on the original input, split on ASCII whitespace. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``text`` (the remaining words joined by spaces) and ``removed`` (spans of word
    offsets).

    Returns one row per input row, and texts are never truncated. A null or empty text has no words.
    Rows with the same id and text are treated as one document and get the same result; other rows
    that share an id are ordered by text hash. Null ids sort last.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = select_texts(documents, *identity_columns())
    with shuffle_cleanup(documents.sparkSession):
        passages = _find_shared_passages(corpus, min_words)
        spans = _find_duplicate_spans(
            _assign_shards(passages, min_words, sharding), min_words, sharding
        )
    release(passages)
    return corpus.join(spans, IDENTITY_COLUMNS, "left").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _split_passages(
    words: Tokens, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first word index and last word index of each passage.

    Each window belongs to exactly one passage, and identical windows never share one: a passage
    ends when its anchor occurrence leaves the window, even if an equal anchor follows.
    """
    anchor_words = max(1, 2 * min_words // 5)
    hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    anchors = hashes
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_window = words.starts_gram(min_words)
    continues_passage = np.zeros(len(anchors) + 1, bool)
    continues_passage[1:-1] = (
        is_window[:-1] & is_window[1:] & (anchors[:-1] == anchors[1:])
    )
    continues_passage[1:] &= anchors != hashes[: len(anchors)]
    first = np.flatnonzero(is_window & ~continues_passage[:-1])
    last = np.flatnonzero(is_window & ~continues_passage[1:])
    return anchors[first], first, last + min_words - 1


def _find_shared_passages(corpus: DataFrame, min_words: int) -> DataFrame:
    """Materialize passages whose anchor occurs more than once. Counting anchors shuffles no text."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Tokens(batch["text"], WHITESPACE_SPLIT_CLASSES)
            anchors, first, _ = _split_passages(words, min_words)
            document_keys = batch["holder"].take(words.rows[first])
            yield pa.record_batch({"holder": document_keys, "anchor": anchors})

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Tokens(batch["text"], WHITESPACE_SPLIT_CLASSES)
            anchors, first, last = _split_passages(words, min_words)
            is_shared = np.isin(anchors, batch["anchors"].flatten().to_numpy())
            anchors = anchors[is_shared]
            first = first[is_shared]
            last = last[is_shared]
            rows, text_bytes = words.rows[first], words.data.tobytes()
            bounds = zip(
                words.starts[first].tolist(), words.ends[last].tolist(), strict=True
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in IDENTITY_COLUMNS},
                    "start": first - words.offsets[rows],
                    "anchor": anchors,
                    "text": pa.array(
                        [text_bytes[start:end] for start, end in bounds], pa.binary()
                    ),
                }
            )

    # Join anchors to documents on a single numeric key. Collisions only cause extra anchor lookups.
    corpus = corpus.select(
        *IDENTITY_COLUMNS, "text", F.coalesce("doc_id", "version").alias("holder")
    )
    occurrences = materialize(
        corpus.select("holder", "text").mapInArrow(
            extract_anchors, _ANCHOR_OCCURRENCES_SCHEMA
        )
    )
    shared_anchors = _find_shared_anchors(occurrences)
    release(occurrences)
    return materialize(
        corpus.join(shared_anchors, "holder").mapInArrow(
            extract_passages, _PASSAGES_SCHEMA
        )
    )


def _find_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Materialize, for each ``holder``, a superset of its ``anchors`` that occur more than once.

    Sorting makes equal anchors adjacent, and including ``holder`` in the partition key spreads a
    frequent anchor across tasks to avoid skew. Rows at batch boundaries are always kept, since
    their duplicate may be in an adjacent batch.
    """

    def keep_adjacent_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            anchors = batch["anchor"].to_numpy()
            is_equal = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
            yield batch.filter(is_equal[:-1] | is_equal[1:])

    sorted_occurrences = occurrences.repartitionByRange(
        "anchor", "holder"
    ).sortWithinPartitions("anchor")
    shared = sorted_occurrences.mapInArrow(keep_adjacent_duplicates, occurrences.schema)
    return materialize(
        shared.groupBy("holder").agg(F.collect_set("anchor").alias("anchors"))
    )


def _assign_shards(
    passages: DataFrame, min_words: int, sharding: ShardingSettings
) -> DataFrame:
    """Assign each passage a ``shard`` so that identical windows are co-located.

    A skewed anchor with too many distinct passages for one automaton, such as a boilerplate line,
    is split: each of its windows becomes a separate passage, sharded by a hash of its full text.
    """
    distinct_counts = passages.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("text")).alias("variety")
    )
    skewed_anchors = materialize(
        distinct_counts.filter(F.col("variety") > sharding.reference_passages)
    )

    words, start = F.col("words"), F.col("start")

    def build_window_passage(offset: Column) -> Column:
        text = F.array_join(F.slice(words, offset + 1, min_words), " ").cast("binary")
        fields = {"start": start + offset, "anchor": F.xxhash64(text), "text": text}
        return F.struct(*alias_columns(fields))

    split_words = F.when(
        F.isnotnull("variety"), F.split(F.col("text").cast("string"), r"[ \t-\r]+")
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.array_size(words) - min_words), build_window_passage
    )
    parts = F.coalesce(windows, F.array(F.struct("start", "anchor", "text")))
    expanded = passages.join(skewed_anchors, "anchor", "left").withColumn(
        "words", split_words
    )
    expanded = expanded.select(*IDENTITY_COLUMNS, F.inline(parts))

    num_shards = get_partition_count(expanded.count(), sharding.reference_passages)
    return expanded.select(
        *_POSITION_COLUMNS, "text", F.pmod("anchor", F.lit(num_shards)).alias("shard")
    )


def _find_duplicate_spans(
    passages: DataFrame, min_words: int, sharding: ShardingSettings
) -> DataFrame:
    """Match each passage against its shard's automaton and materialize ``spans`` per document.

    A reference shard contains the first occurrence of each distinct passage. A task that receives
    a shard's entire stream derives the reference from it. Duplicates grow only the stream, so an
    oversized stream is salted by ``lane`` and the reference shard is replicated for each salt.
    """

    def match_cogroup(reference: pa.Table, stream: pa.Table) -> pa.Table:
        return _match_shard(reference, stream, min_words)

    required_salts = F.ceil(F.count("*") / sharding.streamed_passages).alias("lanes")
    skewed_shards = materialize(
        passages.groupBy("shard").agg(required_salts).filter("lanes > 1")
    )
    num_salts = F.coalesce("lanes", F.lit(1))

    first_position = F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    first_occurrences = materialize(
        passages.join(skewed_shards, "shard")
        .groupBy("shard", "lanes", "text")
        .agg(first_position)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    reference = first_occurrences.select("shard", all_salts, "first.*", "text")
    salt = F.pmod(F.xxhash64(*_POSITION_COLUMNS), num_salts)
    stream = (
        passages.join(skewed_shards, "shard", "left")
        .withColumn("lane", salt)
        .drop("lanes")
    )

    cogrouped = reference.groupBy("shard", "lane").cogroup(
        stream.groupBy("shard", "lane")
    )
    span_list = F.collect_list(F.array("start", "end")).alias("spans")
    spans = materialize(
        cogrouped.applyInArrow(match_cogroup, _SPANS_SCHEMA)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(span_list)
    )
    release(first_occurrences)
    return spans


def _match_shard(reference: pa.Table, stream: pa.Table, min_words: int) -> pa.Table:
    """Return the duplicate spans in the streamed passages as word offsets into their documents."""
    tables = [
        table.select([*_POSITION_COLUMNS, "text"]) for table in (stream, reference)
    ]
    passages = pa.concat_tables(tables, promote_options="default")
    place, version, start = (passages[name].to_numpy() for name in _POSITION_COLUMNS)
    _, document_ranks = np.unique(
        np.column_stack([place, version]), axis=0, return_inverse=True
    )
    positions = (document_ranks.ravel() << 32) + start

    encoded = passages["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    words = list(map(bytes.split, encoded.dictionary.tolist()))
    first_positions = np.full(len(words), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, positions)
    automaton = SuffixAutomaton(
        sorted(zip(first_positions.tolist(), words, strict=True))
    )

    # All later copies of a passage have the same matching statistics, so match only one of them.
    group_keys = (2 * codes + (positions > first_positions[codes]))[: len(stream)]
    _, representatives, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    queries = zip(
        positions[representatives].tolist(),
        codes[representatives].tolist(),
        strict=True,
    )
    group_spans = [
        list(automaton.repeated_spans(position, words[code], min_words))
        for position, code in queries
    ]

    counts = np.array(list(map(len, group_spans)), np.int64)
    bounds = np.array(
        [span for spans in group_spans for span in spans], np.int64
    ).reshape(-1, 2)
    rows = np.repeat(np.arange(len(stream)), counts[group_ids])
    span_starts, span_ends = (
        bounds[
            concat_ranges(lengths_to_offsets(counts)[group_ids], counts[group_ids])
        ].T
        + start[rows]
    )
    return pa.table(
        [place[rows], version[rows], span_starts, span_ends],
        [*_POSITION_COLUMNS, "end"],
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch in slice_batches(batches):
        encoded = batch["text"].cast(pa.large_binary()).to_pylist()
        results = map(_remove_spans, encoded, batch["spans"])
        n_words, n_removed, cleaned_texts, removed_spans = zip(*results, strict=True)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "text": pa.array(cleaned_texts, pa.string()),
                "removed": pa.array(removed_spans, pa.list_(span_type)),
            }
        )


def _remove_spans(text: bytes, spans: pa.ListScalar) -> tuple[int, int, bytes, list]:
    words = text.split()
    kept_words = []
    merged_spans = []
    max_end = 0
    intervals = (
        spans.values.flatten().to_numpy().reshape(-1, 2).tolist()
        if spans.is_valid
        else []
    )
    for start, end in sorted(intervals):
        if merged_spans and start <= max_end:
            start = merged_spans.pop()[0]
        else:
            kept_words += words[max_end:start]
        max_end = max(max_end, end)
        merged_spans.append((start, max_end))
    kept_words += words[max_end:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words), merged_spans
