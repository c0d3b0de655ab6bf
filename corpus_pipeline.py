"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages but the last return rows of `docs` with their columns unchanged, regardless of column names.
Empty input produces empty output at every stage. The result gives each piece's position in its
sequence; writing the sequences themselves is optional.
"""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.llm.documents import read_table
from therapyflow.llm.exact_copies import drop_exact_duplicates
from therapyflow.llm.jaccard import drop_near_duplicates
from therapyflow.llm.queries import packing_plan, build_standard_mix
from therapyflow.llm.repetition import drop_repetitive
from therapyflow.sources.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive texts and texts with fewer than ten words, including null and empty ones."""
    return drop_repetitive(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null texts are treated as empty, null ids sort first, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 80%.
    Texts without words never match, null ids sort last, and identical rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0, 1 or 2 times, keeping its id, so each source reaches its target size.

    A null source forms its own group, a null text counts as zero words, and duplicate rows are
    sampled separately.
    """
    return build_standard_mix(docs).apply(docs)


def best_fit_packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece.

    Duplicates are packed separately and share a sequence only by chance. A null or empty text
    yields a single piece containing only the end-of-text token.
    """
    return packing_plan(docs, sequences_path)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_path: str | None = None
) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`, materializing each output as Parquet.

    A stage's output is deleted as soon as the next stage's output is written. If `sequences_path`
    is set to a new directory, the last stage writes the token ids of all sequences there.
    """

    def run_stages(stages: list, *stage_args: str) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        with scratch_scope() as persist:
            return persist(
                stage(spark, run_stages(upstream_stages), sf_dir, *stage_args), name
            )

    return (
        run_stages(STAGES)
        if sequences_path is None
        else run_stages(STAGES, sequences_path)
    )
