"""Synthetic documents and labels for tests. No text comes from a real corpus."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
INSULTS = ("grobnitz", "flürble", "snarkwit", "zibblet")

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "place",
        "version",
        "label",
        "score",
        "spans",
        "words",
        "start",
        "end",
        "rank",
    ),
    *(
        "fingerprint",
        "component",
        "anchor",
        "shard",
        "slot",
        "block",
        "weight",
        "position",
        "ids",
    ),
    *(
        "kind",
        "hex",
        "owner",
        "cuts",
        "license",
        "tagging",
        "_salt",
        "_block",
        "with.dot",
    ),
)
_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ta", "wo", "ny", "pi", "ho", "ju", "vä")


def generate_text(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], sources: int = 1
) -> DataFrame:
    """Create documents with sequential IDs from 0, assigning sources round-robin."""
    return make_documents_from_rows(
        spark, ((n, text, f"s{n % sources}") for n, text in enumerate(texts))
    )


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def generate_labelled_texts(count: int = 400) -> list[tuple[str, int, int]]:
    """Return ``(text, quality, toxic)`` rows: low quality is all caps, toxic has invented insults."""
    rng, examples = random.Random(0), []
    for seed in range(count):
        words = generate_text(seed, rng.randint(15, 60)).split()
        is_high_quality = rng.random() > 0.25
        is_toxic = rng.random() < 0.2
        for insult in rng.choices(INSULTS, k=3 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        text = " ".join(words) if is_high_quality else "!! ".join(words).upper()
        examples.append((text, int(is_high_quality), int(is_toxic)))
    return examples


LONG_TEXT = generate_text("long", 250_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, generate_text("twice"), "a"),
    (4, generate_text("twice"), "a"),
    (None, generate_text("nameless"), "b"),
    (None, None, None),
    (-5, "🙂 監視\x00 x", "b"),
    (6, LONG_TEXT, "b"),
]
