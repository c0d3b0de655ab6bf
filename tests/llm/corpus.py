"""Small test corpora and shared helpers. All texts are synthetic."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.frames import make_df
from therapyflow.llm.queries import TOKENIZER_FILE

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *"row key found size copies kept score shard slot chunk length digest block a.b".split(),
    *"number order entries stays variant".split(),
]
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(LOWER_CASE)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Straße İÉ ΣΑΣ é 中文  😀 <|endoftext|> it's 12,5\x00\x1f",
    "straße İé ΣΑΣ é 中文  😀 <|endoftext|> it's 12,5\x00\x1f",
    "x" * 20_000,
    "a b\n a b\na b\n\n\n# | *\n# | *\r\na b",
    "la " * 3000,
    random_text(0, 60_000),
]
EDGE_CASE_ROWS = [
    *[(i - 3, text, [None, "a", "b"][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)],
    (2**62, random_text(1, 40), "a"),
    (50, random_text(2, 40), "b"),
    (50, random_text(2, 40), "b"),
    (50, random_text(3, 40), "b"),
    (None, random_text(4, 40), None),
    (None, random_text(1, 40), "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows and add all the conflicting columns."""
    docs = make_df(spark, "doc_id long, text string, source string", rows)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_doc_rows(texts: list[str | None], first: int = 100) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts, first)]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `frames.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def spark_xxhash64(*parts: str | np.integer | None) -> int:
    """Reproduce Spark's `xxhash64`: hash each non-null part, seeded with the previous hash."""
    result = 42
    for part in parts:
        if part is not None:
            data = part.encode() if isinstance(part, str) else part.tobytes()
            result = xxhash.xxh64_intdigest(data, result)
    return result - 2**64 * (result >= 2**63)


def reference_uniform(*parts: str | np.integer | None) -> float:
    return ((spark_xxhash64(*parts) % 2**64 >> 12) + 0.5) / 2**52


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def token_ids(text: str | None, end_id: int, name: str = TOKENIZER_FILE) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
