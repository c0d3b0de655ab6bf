"""End-to-end tests of the corpus pipeline on hand-crafted inputs."""

from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    make_doc_rows,
    random_text,
    token_ids,
)
from tests.support.frames import values
from therapyflow.session import ship_package
from therapyflow.sources.scratch import materialize, get_scratch_root


def collect_doc_ids(docs) -> list[int | None]:
    return [doc_id for (doc_id,) in values(docs, "doc_id")]


def test_each_stage_processes_previous_stage_output(spark):
    article = random_text(10, 200)
    rows = [
        (1, article, "a"),
        (2, article.upper(), "a"),
        (3, f"{article} and a footer", "b"),
        (4, "buy now " * 100, "b"),
        (5, None, "b"),
        (6, random_text(11, 200), "b"),
        (6, random_text(11, 200), "b"),
        (7, random_text(12, 1000), "b"),
        (None, random_text(13, 200), None),
    ]
    docs, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, ""), name)
        assert result_df.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result_df, collect_doc_ids(result_df)
    assert ids_by_stage["quality_rules"] == [None, 1, 2, 3, 6, 6, 7]
    assert ids_by_stage["exact_dedup"] == [None, 2, 3, 6, 7]
    assert ids_by_stage["near_dedup"] == [None, 2, 6, 7]
    assert ids_by_stage["source_mixing"] in (
        [None, None, 2, 2, 6, 7],
        [None, None, 2, 2, 6, 6, 7],
    )

    token_counts_df = (
        corpus_pipeline.best_fit_packing(spark, docs, "")
        .groupBy("doc_id")
        .sum("length")
    )
    expected_token_counts = Counter()
    for doc_id, text in values(docs, "doc_id", "text"):
        expected_token_counts[doc_id] += len(token_ids(text, 0))
    assert dict(token_counts_df.collect()) == expected_token_counts


def test_exact_and_near_dedup_handle_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected_exact_ids = [None, -2, -1, 1, 2, 3, 4, 5, 6, 7, 50, 50, 2**62]
    assert (
        collect_doc_ids(corpus_pipeline.exact_dedup(spark, docs, ""))
        == expected_exact_ids
    )
    expected_near_ids = [None, -3, -2, -1, 0, 2, 3, 4, 5, 6, 7, 50, 50, 2**62]
    assert (
        collect_doc_ids(corpus_pipeline.near_dedup(spark, docs, ""))
        == expected_near_ids
    )


def test_run_handles_empty_input_and_cleans_up_intermediate_outputs(spark, tmp_path):
    ship_package(spark)
    initial_entries = set(get_scratch_root(spark).names())
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} < set(
        packed_df.columns
    )
    (new_entry,) = set(get_scratch_root(spark).names()) - initial_entries
    assert "best_fit_packing" in new_entry


def test_written_sequences_match_packing_plan(spark, tmp_path):
    texts = [random_text(seed, 20 + 40 * seed) for seed in range(20)]
    documents(spark, make_doc_rows(texts, first=0)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "sequences"))
    expected = defaultdict(bytes)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        ids = token_ids(texts[piece.doc_id], 0)[piece.start :][: piece.length]
        expected[piece.sequence_id] += token_ids_to_bytes(ids)
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert len(expected) > 10 and values(sequences_df, "sequence_id", "ids") == list(
        expected.items()
    )
