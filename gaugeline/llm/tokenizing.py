"""Tokenize text with a ``tokenizers`` definition, encoding each distinct word only once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from gaugeline.llm.arrays import (
    to_binary_array,
    build_byte_classes,
    classify_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _ALPHANUMERIC, _MARK, _OTHER = range(4)
_BYTE_CLASSES = build_byte_classes(
    string.whitespace, string.ascii_letters + string.digits, string.punctuation
)
# UTF-8 lead bytes for U+00C0 to U+0FFF, a range that contains no whitespace.
_LETTER_LEAD_BYTES = (0xC3, 0xE0)
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A plain byte-level BPE never merges across word boundaries. For these tokenizers, texts are
    split into words and each word's token ids are cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1

        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level(self._tokenizer, vocabulary)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            ids_per_text = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                np.array(list(map(len, ids_per_text)))
            )

        data, text_offsets = flatten_bytes(texts)
        is_boundary = _find_word_starts(data)
        for added_token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, added_token)):
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._offsets[cache_indices]
        lengths = np.diff(self._offsets)[cache_indices]
        word_indices = words.indices.to_numpy()
        ids = self._word_ids[concat_ranges(starts[word_indices], lengths[word_indices])]
        return (
            ids,
            lengths_to_offsets(lengths[word_indices])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        # Arrow rehashes the second argument on every call, so pass the batch's small word set there.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._remember(words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunk_starts = range(0, len(strings), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                self._ids(strings[start : start + _WORDS_PER_CALL])
                for start in chunk_starts
            ]
        )
        # Tokens cover the input bytes exactly, so byte offsets locate the end of each word's ids.
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1][1:]
        )

        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets, len(self._word_ids) + ends])
        self._word_ids = np.concatenate([self._word_ids, ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._offsets = np.zeros(1, np.int64)
        self._word_ids = np.zeros(0, np.uint32)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def make_encoder_factory(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a factory that lazily creates one shared encoder per Python worker.

    Workers reuse their copy of a broadcast value across tasks. Storing the encoder in that copy
    lets later tasks start with a warm word cache. Token ids do not depend on the cache contents.
    """
    state_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = state_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level regex starts a match regardless of context.

    These are: a space before a visible character, punctuation after an ASCII letter or digit,
    whitespace after a visible character, and a visible character after a single newline.
    """
    classes = classify_bytes(data, _BYTE_CLASSES)
    is_visible = (classes == _ALPHANUMERIC) | (classes == _MARK)
    is_visible_start = is_visible | (
        (data >= _LETTER_LEAD_BYTES[0]) & (data <= _LETTER_LEAD_BYTES[1])
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible_start[1:]
    is_boundary[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _MARK)
    is_boundary[1:-1] |= is_visible[:-1] & (classes[1:] == _SPACE)
    is_boundary[2:-1] |= (
        is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible_start[2:]
    )
    return is_boundary
