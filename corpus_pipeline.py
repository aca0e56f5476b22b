"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the schema. Null and
empty texts pass the toxicity filter and, like repeated rows, are deduplicated to a single row. A
null source is mixed like any other. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.mixing import compute_temperature_weights, mix_sources
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.plans import read_training_labels
from gaugeline.llm.secrets import redact_secrets
from gaugeline.llm.simhash import drop_near_duplicates
from gaugeline.llm.toxicity import drop_toxic, fit_toxicity
from gaugeline.session import materialize, release


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labelled documents in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_toxicity(training_docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def scan_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live, without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, dropping data over quota."""
    return mix_sources(docs, compute_temperature_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1024 token ids and return their segments."""
    return pack_documents(docs, sequence_length=1024)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_dedup", deduplicate),
    ("secret_scan", scan_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
