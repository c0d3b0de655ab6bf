"""Tests for token encoding and the round trip through Arrow files."""

import os
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    documents,
    sort_rows,
    random_text,
    token_ids,
)
from tests.support.frames import values
from therapyflow.llm import tokenizing
from therapyflow.llm.queries import TOKENIZER_FILE
from therapyflow.llm.token_files import TokenFile, TokenFiles
from therapyflow.llm.tokenizing import Encoder, sanitize_documents

SEQUENCE_LENGTH = 32


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_library_with_small_cache(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 10_000)
    encoder = Encoder(spark, name, end_id=2)
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        [random_text(1, 99)],
        [random_text(1, 200), "", "one"],
    ):
        ids, runs = encoder(pa.array(texts))
        assert runs.lists(ids).to_pylist() == [
            token_ids(text, 2, name) for text in texts
        ]


@pytest.mark.parametrize(
    ("added", "parts", "wordwise"),
    [
        (["<|user|>", "[MASK]"], {}, True),
        (["node.js"], {}, False),
        (["machine learning"], {}, False),
        (["for"], {}, False),
        ([], {"normalizer": normalizers.Replace("machine learning", "ml")}, False),
        ([], {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, False),
    ],
)
def test_token_ids_match_library_for_customized_tokenizers(
    spark, tmp_path, added, parts, wordwise
):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    tokenizer.add_tokens(added)
    for name, component in parts.items():
        setattr(tokenizer, name, component)
    tokenizer.save(str(tmp_path / "changed.json"), pretty=False)
    assert tokenizing.supports_word_caching(tokenizer.to_str()) == wordwise

    texts = ["use node.js for machine learning", "before<|user|>. a [MASK], b[mask]c"]
    ids, runs = Encoder(spark, str(tmp_path / "changed.json"), end_id=2)(
        pa.array(texts)
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert runs.lists(ids).to_pylist() == [[*encoding.ids, 2] for encoding in expected]


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert values(sanitize_documents(docs), "text") == [("a�b",)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token files")
    # Simulate a partial file left behind by a lost executor.
    (path / "tokens-0000000-0000-lost.arrow").write_bytes(b"ARROW1")
    encoder = Encoder(spark, TOKENIZER_FILE, end_id=2)
    TokenFiles(spark, str(path)).write(
        documents(spark, EDGE_CASE_ROWS), encoder, SEQUENCE_LENGTH, 7, 150
    )
    return path


def test_round_trip_preserves_document_content_and_order(spark, folder):
    starts, doc_ids, ids = zip(
        *values(TokenFiles(spark, str(folder)).documents(), "start", "doc_id", "ids")
    )
    expected = sort_rows(
        (doc_id, token_ids_to_bytes(token_ids(text, 2)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(zip(doc_ids, ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == list(
        accumulate([len(id_bytes) // 4 for id_bytes in ids[:-1]], initial=0)
    )


def test_sequences_support_zero_copy_random_access(spark, folder):
    manifest = (
        TokenFiles(spark, str(folder)).manifest().orderBy("first_token").collect()
    )
    expected_offsets = accumulate([row.sequences for row in manifest[:-1]], initial=0)
    assert [row.first_sequence for row in manifest] == list(expected_offsets)

    largest = max(manifest, key=lambda row: row.tokens)
    file = TokenFile(str(folder / largest.file))
    token_stream = file.documents()[1].tolist()
    assert len(file) == largest.sequences > 1000
    for index in (700, 0, len(file) - 1):
        allocated = pa.total_allocated_bytes()
        ids, mask = file[index]
        assert pa.total_allocated_bytes() <= allocated and not ids.flags.owndata
        expected = token_stream[index * SEQUENCE_LENGTH :][:SEQUENCE_LENGTH]
        padding = SEQUENCE_LENGTH - len(expected)
        assert ids.dtype == "uint16" and ids.tolist() == expected + [7] * padding
        assert mask.to_pylist() == [True] * len(expected) + [False] * padding
    with pytest.raises(IndexError):
        file[len(file)]


def test_output_is_write_once_and_unreadable_until_committed(spark, folder, tmp_path):
    encoder = Encoder(spark, TOKENIZER_FILE, end_id=2)
    with pytest.raises(FileExistsError):
        TokenFiles(spark, str(folder)).write(documents(spark, []), encoder)
    files = TokenFiles(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        files.documents()
    files.write(documents(spark, []), encoder)
    assert files.documents().isEmpty()


def test_round_trip_preserves_token_ids_above_uint16_range(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        documents(spark, [(1, None)]),
        Encoder(spark, TOKENIZER_FILE, end_id=70_000),
        length=1,
    )
    assert values(files.documents()) == [(1, 0, token_ids_to_bytes([70_000]))]
