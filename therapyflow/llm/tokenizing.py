"""Encode texts as token ids, using a tokenizer file from the `tokenizers` library.

In a DataFrame, token ids are packed into a binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from therapyflow.llm.documents import select_id_and_text
from therapyflow.llm.text import Runs, hash_words, split_words

# Size limit for each Python worker's word cache. The cache is cleared once it exceeds this.
MEMO_BYTES = 96 * 2**20
CACHE_SLOTS = 2**23
# The library's encodings take hundreds of bytes per token, so encode only a few texts at a time.
TEXTS_PER_CALL = 16
WORDS_PER_TEXT = 32
# The normalizers, and the only pre-tokenizer configuration, known not to use context across
# whitespace or across the boundary between a letter and a following period or comma.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Added tokens that match this pattern are never split and never occur inside an alphabetic word.
SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][\w|/]+[>\]]", re.ASCII)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = []
    for start in range(0, len(texts), TEXTS_PER_CALL):
        chunk = texts[start : start + TEXTS_PER_CALL].to_pylist()
        ids += [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, Runs]:
    return ids.flatten().to_numpy(), Runs.of_sizes(pc.list_value_length(ids).to_numpy())


def _pretokenize(batch: pa.Array) -> tuple[pa.StringArray, Runs]:
    """Split texts on whitespace and before any period or comma that follows a letter in a-z."""
    words, text_runs = split_words(batch)
    bounds = Runs.of_sizes(pc.binary_length(words).to_numpy()).bounds
    data = words.buffers()[2]
    codes = np.frombuffer(data, np.uint8, bounds[-1])
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_letter = (codes >= ord("a")) & (codes <= ord("z"))
    is_boundary[1:-1] = is_letter[:-1] & (
        (codes[1:] == ord(".")) | (codes[1:] == ord(","))
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pretokens = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return pretokens, Runs(offsets.searchsorted(bounds[text_runs.bounds]))


class _CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab().items() if suffix else []
        self._word_ends = np.array(
            [id_ for token, id_ in vocabulary if token.endswith(suffix)]
        )
        self._forget()

    def __call__(self, batch: pa.Array) -> tuple[np.ndarray, Runs]:
        words, text_runs = _pretokenize(batch)
        words = words.dictionary_encode()
        cache_rows = self._rows(words.dictionary)
        ids, word_runs = _flatten_ids(self._ids.take(cache_rows).take(words.indices))
        return ids, Runs(word_runs.bounds[text_runs.bounds])

    def _forget(self) -> None:
        self._row_in_slot = np.zeros(CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def _rows(self, words: pa.Array) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        slots = hash_words(words) % CACHE_SLOTS
        cache_rows = self._row_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_rows), words))
        is_alpha = np.asarray(pc.utf8_is_alpha(words.take(misses)))
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        new_words = words.take(misses)
        num_alpha = is_alpha.sum()
        ids = [
            self._encode_together(new_words[:num_alpha]),
            _encode(self._tokenizer, new_words[num_alpha:]),
        ]
        cache_rows[misses] = self._row_in_slot[slots[misses]] = len(
            self._words
        ) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return cache_rows

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined groups, splitting the ids at end-of-word tokens.

        Falls back to encoding words individually unless there is one end-of-word token per word.
        """
        text_runs = Runs(
            np.append(np.arange(0, len(words), WORDS_PER_TEXT), len(words))
        )
        ids, _ = _flatten_ids(
            _encode(self._tokenizer, pc.binary_join(text_runs.lists(words), " "))
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(words):
            return _encode(self._tokenizer, words)
        return Runs(np.append(0, end_offsets)).lists(ids)


def supports_word_caching(definition: str) -> bool:
    """Return whether the tokenizer is known to give a word the same ids regardless of context."""
    config = json.loads(definition)
    model = config["model"]
    normalizer = config["normalizer"] or {"normalizers": []}
    suffix = model.get("end_of_word_suffix") or ""
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not any(token["single_word"] for token in config["added_tokens"])
    )


@lru_cache(maxsize=1)
def _make_batch_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, Runs]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if supports_word_caching(definition):
        return _CachedWordEncoder(tokenizer)
    return lambda batch: _flatten_ids(_encode(tokenizer, batch))


class Encoder:
    """A tokenizer that appends `end_id` to every text and adds no other special tokens.

    `file` is a path, or a file name under `TOKENIZER_DIR`; only the driver needs access to it.
    Tokenizers that pass `supports_word_caching` encode each distinct word once, which produces the
    same ids several times faster. All other tokenizers encode whole texts.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int) -> None:
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        self.max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self._definition = spark.sparkContext.broadcast(definition)

    def __call__(self, batch: pa.Array) -> tuple[np.ndarray, Runs]:
        """Return the flattened token ids of all texts and one run per text."""
        ids, text_runs = _make_batch_encoder(self._definition.value)(batch)
        return np.insert(ids, text_runs.bounds[1:], self.end_id), Runs.of_sizes(
            text_runs.sizes + 1
        )


def sanitize_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def pack_token_ids(ids: np.ndarray, runs: Runs) -> pa.BinaryArray:
    """Pack each run of token ids into one binary value."""
    buffers = [
        pa.array(4 * runs.bounds, pa.int32()).buffers()[1],
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(runs.sizes), [None, *buffers])
