"""A Bloom filter on join keys, for pruning rows before they are shuffled.

Spark injects a runtime Bloom filter only if session-wide size thresholds are met and the build side
has a selective predicate, which a materialized key list lacks. This one uses built-in functions, so
it works in any session, supports code generation and can also be negated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.sources.scratch import materialize

# Session config key and default for the maximum filter size. Every task holds the full filter.
FILTER_BYTES = "spark.therapyflow.filterBytes"
DEFAULT_FILTER_BYTES = 32 * 2**20
# The false positive rate is 0.5% at BITS_PER_KEY and 56% at MIN_BITS_PER_KEY.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 2
NUM_HASHES = 4
WORDS_PER_PAGE = 4096


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def build_bloom_predicate(build_side: DataFrame, keys: list[str]) -> Column:
    """Build a predicate that matches all `keys` in `build_side`, with few false positives.

    Probe keys must have the same types. `build_side` is scanned twice and should be materialized.
    If it has too many rows for a maximum-size filter to be selective, the predicate is always true.
    """
    spark = build_side.sparkSession
    row_count = build_side.count()
    max_words = int(spark.conf.get(FILTER_BYTES, str(DEFAULT_FILTER_BYTES))) // 8
    num_words = min(row_count * BITS_PER_KEY // 64 + 1, max_words)
    if 64 * num_words <= row_count * MIN_BITS_PER_KEY:
        return F.lit(True)

    # All bits for a key are in one word, so a lookup costs a single memory access.
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = (F.shiftrightunsigned(key_hash, 6 * NUM_HASHES) % num_words).cast(
        "int"
    )
    bit_offsets = [
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(NUM_HASHES)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, offset) for offset in bit_offsets],
    )

    zero_words = spark.range(num_words).selectExpr("int(id) AS word", "0L AS bits")
    pages = (
        zero_words.unionByName(
            build_side.select(word_index.alias("word"), mask.alias("bits"))
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word DIV {WORDS_PER_PAGE} AS page"))
        .agg(_collect_sorted("word", "bits").alias("words"))
    )
    bitset = (
        materialize(pages, "filter")
        .agg(F.flatten(_collect_sorted("page", "words")))
        .scalar()
    )
    return mask.bitwiseAND(F.bitwise_not(F.get(bitset, word_index))) == 0
