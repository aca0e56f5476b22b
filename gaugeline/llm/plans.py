"""Plans that run each corpus operator with its default settings on the tables in a directory.

The plans return decisions and digests, which are small enough to store and compare between runs.
The underlying operators return the full texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.licenses import find_licenses
from gaugeline.llm.mixing import compute_temperature_weights, schedule_sources
from gaugeline.llm.neighbours import build_index, search_index
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.quality import fit_quality, score_quality
from gaugeline.llm.secrets import BASE_RULES, find_secrets
from gaugeline.llm.simhash import find_near_duplicates
from gaugeline.llm.substrings import remove_duplicate_substrings
from gaugeline.llm.toxicity import fit_toxicity, score_toxicity
from gaugeline.llm.training import is_held_out


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    return schedule_sources(documents, compute_temperature_weights(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and classify scores of 0.3 or more as high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_training_labels(spark, data_dir))
    return score_quality(documents, model).select(*_prediction_columns(0.3))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, distinguishing live secrets from copied examples.

    Base rule spans cover the full regex match, so an assignment span starts at the variable name.
    """
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    base_kinds = [rule.name for rule in BASE_RULES]

    def to_report_span(span: Column, position: Column) -> Column:
        is_extended = ~span["kind"].isin(*base_kinds)
        start = F.when(is_extended, span["start"]).otherwise(span["match_start"])
        sort_keys = (
            start.alias("start"),
            is_extended.alias("added"),
            position.alias("position"),
        )
        return F.struct(
            *sort_keys,
            *(span[field].alias(field) for field in ("kind", "end", "verdict")),
        )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return F.size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(entries, ",")

    return findings.withColumn(
        "spans", F.array_sort(F.transform("spans", to_report_span))
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the full index with every 20th embedding for its top 20 neighbours by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), count=20
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 20 or more words and return word counts and text digests."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, flag scores of 0.5 or more, and locate the toxic words."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        *_prediction_columns(0.5), "toxic_words", "spans"
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, grouping similar documents together."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), sequence_length=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(documents, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]
