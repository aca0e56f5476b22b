"""Tests for sequence packing: exact round trip of token IDs and Hilbert curve ordering."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import plans, tokenizing
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.hilbert import hilbert_keys
from gaugeline.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tests.comparison import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, generate_text


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 4000)
    parts = [
        *" \n\t\r\x0b\x1c\x00\x85\xa0 　'.!-_7éЖ監🙂",
        "  ",
        " ",
        "'s",
        "'ll",
        "The",
    ]
    encoder = tokenizing.Encoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    rng = random.Random(0)
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
        texts += ["a <|endoftext|>b", ""]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_curve_packing_packs_every_token_exactly_once_without_gaps(
    spark, corpus, ids_of
):
    rows = read_corpus_table(spark, corpus, "documents").collect()
    expected = {row.doc_id: ids_of(row.text) for row in rows}
    chunks = plans.curve_packing(spark, corpus).sort("sequence_id", "offset").collect()
    tokens_per_doc, total_tokens = defaultdict(int), 0
    for chunk in chunks:
        token_ids = np.array(
            expected[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.sequence_id, chunk.offset) == divmod(total_tokens, 1024)
        assert (
            chunk.offset + chunk.length <= 1024
            and chunk.start == tokens_per_doc[chunk.doc_id]
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids),
            len(expected[chunk.doc_id]),
        )
        tokens_per_doc[chunk.doc_id] += chunk.length
        total_tokens += chunk.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert all(
        previous.curve_key <= current.curve_key
        for previous, current in pairwise(chunks)
    )


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(0)
    topics = [
        "red green blue pink",
        "cat dog bird fish",
        "one two six ten",
        "sun moon star sky",
    ]
    texts = [" ".join(rng.choices(topics[n % 4].split(), k=200)) for n in range(200)]
    chunks_df = pack_documents(make_documents(spark, texts)).filter("start = 0")
    topic_order = [
        chunk.doc_id % 4 for chunk in chunks_df.sort("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topic_order)) < 15


def test_duplicates_are_packed_and_assembled_in_doc_id_order(spark, ids_of):
    text = generate_text("copied", 5)
    chunks_df = pack_documents(make_documents(spark, [text] * 50), sequence_length=16)
    sequences = assemble_sequences(chunks_df).sort("sequence_id").collect()
    doc_ids = [doc_id for sequence in sequences for doc_id in sequence.doc_ids]
    assert (
        b"".join(row.ids for row in sequences)
        == np.array(ids_of(text) * 50, "<u4").tobytes()
    )
    assert doc_ids == sorted(doc_ids) and {len(row.ids) for row in sequences[:-1]} == {
        4 * 16
    }


def test_worker_reuse_does_not_change_token_ids(spark, ids_of):
    texts = [generate_text(seed, 20) for seed in range(120)]
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    chunks_df = pack_documents(
        make_documents(spark, texts).repartition(num_tasks), sequence_length=1 << 20
    )
    expected = [np.array(ids_of(text), "<u4").tobytes() for text in texts]
    assert_rows_equal(chunks_df.select("doc_id", "ids"), enumerate(expected))


def test_packs_all_edge_case_rows(odd, empty, ids_of):
    chunks_df = pack_documents(odd).drop("ids")
    expected = [(doc_id, len(ids_of(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        chunks_df.filter("start = 0").select("doc_id", "doc_tokens"), expected
    )
    assert_rows_equal(
        chunks_df.groupBy().sum("length"), [(sum(size for _, size in expected),)]
    )
    assert pack_documents(empty).isEmpty()
