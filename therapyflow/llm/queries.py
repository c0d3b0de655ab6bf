"""Queries that apply the operators to a directory of tables, called as `query(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm.documents import read_table, text_or_empty
from therapyflow.llm.exact_copies import CopyIndex
from therapyflow.llm.jaccard import JaccardJoin
from therapyflow.llm.mixing import SourceMix
from therapyflow.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    assign_pieces_to_sequences,
)
from therapyflow.llm.periodic_runs import RUN_COLUMNS, RUN_FIELDS, find_runs
from therapyflow.llm.ranks import with_global_row_number
from therapyflow.llm.repetition import evaluate_repetition
from therapyflow.llm.sharding import assign_shards, shard_for_key
from therapyflow.llm.suffix_tree import SuffixTreeModel
from therapyflow.llm.tasks import store
from therapyflow.llm.token_files import TokenFiles
from therapyflow.llm.tokenizing import Encoder
from therapyflow.llm.top_k import NormIndex
from therapyflow.llm.toxicity import train_toxicity
from therapyflow.llm.url_lists import apply_url_lists
from therapyflow.llm.vectors import quantize
from therapyflow.llm.whitening import Whitening
from therapyflow.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = [3, 1, 2]


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards, and its shard if one is added."""
    docs = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), [1.0] * (NUM_SHARDS + 1))
    return assign_shards(docs, [1.0] * NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir), shingle_words=4, min_percent=85
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out(5, 0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return CopyIndex.of(read_table(spark, data_dir)).copies().drop("text_hash")


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    files = TokenFiles(spark, str(create_scratch_folder(spark, "tokens")))
    files.write(
        read_table(spark, data_dir),
        Encoder(spark, TOKENIZER_FILE, end_id=2),
        SEQUENCE_TOKENS,
    )
    return files.documents().select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packing_plan(docs: DataFrame, sequences_path: str | None = None) -> DataFrame:
    """Return each piece of `docs` with its token checksum and position in a training sequence.

    If `sequences_path` is given, the assembled sequences are written there. It must not exist yet.
    """
    pieces = split_into_pieces(
        docs, Encoder(docs.sparkSession, TOKENIZER_FILE, end_id=0), SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if sequences_path is None:
        return assign_pieces_to_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)
    assigned_pieces = store(
        assign_pieces_to_sequences(pieces, SEQUENCE_TOKENS), "placed"
    )
    assemble_sequences(assigned_pieces).write.parquet(sequences_path)
    return assigned_pieces.drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit plan for packing all documents into sequences of up to 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = SuffixTreeModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size.

    Sources are sorted by name, nulls last, and assigned the repeating weights 3, 1, 2.
    """
    sources = with_global_row_number(
        docs.select("source").distinct(), F.isnull("source"), F.col("source")
    )
    weight = F.lit(SOURCE_WEIGHTS)[F.col("place") % len(SOURCE_WEIGHTS)]
    return SourceMix(
        sources.select("source", weight.alias("weight")), share=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mix's sampling plan, with the word count taken from each document."""
    docs = read_table(spark, data_dir)
    return build_standard_mix(docs).plan(docs)


def capture_verdicts(captures: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Return each captured page with the URL list entry that applied to it at fetch time."""
    return apply_url_lists(
        captures.select("page_id", "url", "fetched_at"), list_entries
    )


# Assumes clean input: unique page ids, normalised patterns and one entry per pattern and day.
CAPTURE_VERDICTS_SQL = """
WITH visits AS (
    SELECT page_id, url, fetched_at,
           DATE '1970-01-01' + floor(epoch(fetched_at) / 86400)::INT AS day,
           lower(regexp_extract(url, '//([^/?#]+)', 1)) AS host,
           regexp_extract(url, '//[^/?#]+([^?#]*)', 1) AS path
    FROM captures
), intervals AS (
    SELECT list_name, pattern, action, effective_date AS valid_from,
           least(expires_date, lead(effective_date)
                 OVER (PARTITION BY list_name, pattern ORDER BY effective_date)) AS valid_to,
           split_part(pattern, '/', 1) AS domain,
           pattern[length(domain) + 1:] AS prefix
    FROM list_entries
    WHERE pattern <> ''
)
SELECT page_id, url, fetched_at, action IS DISTINCT FROM 'block' AS kept,
       list_name, pattern, action, valid_from, valid_to,
       count(action) OVER (PARTITION BY page_id) AS active_entries
FROM visits
LEFT JOIN intervals
       ON action <> 'remove' AND valid_from <= day AND coalesce(day < valid_to, true)
      AND ends_with('.' || host, '.' || domain) AND starts_with(path || '/', prefix || '/')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain) DESC, length(prefix) DESC,
                           action DESC, list_name DESC) = 1
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return evaluate_repetition(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )


def _read_quantized_embeddings(
    spark: SparkSession, data_dir: str, *quantize_args: int
) -> DataFrame:
    vector = quantize(F.col("embedding"), *quantize_args).alias("embedding")
    return read_table(spark, data_dir, "embeddings").select("vec_id", vector)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by integer inner product."""
    vectors = _read_quantized_embeddings(spark, data_dir, 256)
    return NormIndex.of(vectors).search(vectors.filter(F.col("vec_id") % 50 == 0), k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.levels, v.levels)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _scaled_squared_deviation(model: Whitening) -> Column:
    """Sum (n * x - S) ** 2 over a vector in exact integers, returning null on 64-bit overflow."""

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(F.zeroifnull(value), F.lit(model.size)), total
        )
        return F.try_multiply(deviation, deviation)

    totals = F.lit(model.sums.tolist()).try_cast("array<long>")
    return F.aggregate(
        F.zip_with("embedding", totals, squared_deviation),
        F.lit(0).cast("long"),
        F.try_add,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each quantized embedding on the top eight principal axes, one row per `component`."""
    vectors = _read_quantized_embeddings(spark, data_dir, 1024, 100_000)
    model = Whitening.fit(vectors, components=8)
    whitened = model.apply(vectors).select(
        "vec_id", _scaled_squared_deviation(model).alias("deviation"), "whitened"
    )
    whitened = store(whitened, "whitened")
    exploded = whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.size).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("axis")]
        .alias("explained"),
        F.lit(model.identity_error(whitened)).alias("identity_error"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    ranked = F.transform(
        "runs",
        lambda run: F.struct(-run["length"], *[run[name] for name in RUN_COLUMNS]),
    )
    longest_run = F.array_min(ranked).cast(f"struct<rank: long, {RUN_FIELDS}>")
    lines = F.transform(
        "runs",
        lambda run: F.printf(F.lit("%s,%s,%s\n"), *[run[n] for n in RUN_COLUMNS]),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *[f"longest.{name}" for name in RUN_COLUMNS],
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
