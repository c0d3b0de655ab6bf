"""An exact edit-distance join and spelling suggestions for unmatched lookup keys.

Query keys (`sought`) are matched against reference keys (`listed`). If a reference key is split
into k + 1 segments, k edits leave one segment intact and near its original position (Li, Deng, Wang
and Feng, 2011). Keys are therefore compared only within blocks that share a segment. Composite keys
share long substrings, such as a tumor name, which produce oversized blocks. These drop the shared
segment and are re-blocked on the remainder until one side is small. The number of comparisons then
scales with the keys and the matches rather than with their product.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.numbers import finite
from therapyflow.operators.allocation import MECHANISM_KEY, normalize_mechanism_keys
from therapyflow.operators.frames import union_all
from therapyflow.operators.launches import INCIDENCE_KEY
from therapyflow.operators.skew import with_group_aggregates
from therapyflow.sources.scratch import materialize, scratch_scope

# Compare a block once either side has at most SMALL_SIDE keys, in tiles of TILE_KEYS keys per side.
SMALL_SIDE, TILE_KEYS = 64, 1024


def _block_by_segments(rows: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to a block per segment, keeping the remaining text in `rest`.

    `size` is the length of `rest` for the reference keys. A query key emits each segment at every
    offset that the edits before and after the segment could have shifted it to.
    """
    length_diff = "length(rest) - size"
    segments_after = f"({max_edits} - segment)"
    shift_bounds = f"greatest(-segment, {length_diff} - {segments_after}), least(segment, {length_diff} + {segments_after})"
    return (
        rows.selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr(
            "*", f"explode(if(is_listed, array(0), sequence({shift_bounds}))) AS shift"
        )
        .selectExpr(
            "*",
            f"int(size * segment DIV {max_edits + 1}) + shift AS start",
            f"int(size * (segment + 1) DIV {max_edits + 1}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "lookup",
            "key",
            "is_listed",
            "xxhash64(block, segment, substring(rest, start + 1, stop - start)) AS block",
            "left(rest, start) || substring(rest, stop + 1) AS rest",
            "size - (stop - start) AS size",
        )
    )


def _iter_comparable_blocks(
    sought: DataFrame, listed: DataFrame, max_edits: int
) -> Iterator[DataFrame]:
    """Yield blocks ready for pairwise comparison, with their `sought` and `listed` key counts."""
    size_expr = f"explode(sequence(length(key) - {max_edits}, length(key) + {max_edits})) AS size"
    rows = sought.selectExpr(
        "lookup", "key", "false AS is_listed", size_expr
    ).unionByName(
        listed.selectExpr("lookup", "key", "true AS is_listed", "length(key) AS size")
    )
    rows = rows.selectExpr("*", "xxhash64(lookup, size) AS block", "key AS rest")
    counts = {
        "listed": F.count_if("is_listed"),
        "sought": F.count_if(~F.col("is_listed")),
    }
    # A remainder of at most `max_edits` characters is too short to split into segments.
    needs_split = (F.least("listed", "sought") > SMALL_SIDE) & (
        F.col("size") > max_edits
    )
    while True:
        with scratch_scope() as materialize_result:
            with_counts = with_group_aggregates(
                materialize(rows, "keys"), ["block"], **counts
            )
            blocks = materialize_result(
                with_counts.filter("listed > 0 AND sought > 0"), "blocks"
            )
        yield blocks.filter(~needs_split)
        if blocks.filter(needs_split).isEmpty():
            return
        rows = _block_by_segments(blocks.filter(needs_split), max_edits).distinct()


def find_similar_keys(
    sought: DataFrame, listed: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find all pairs of a query `key` and a reference key (`suggestion`) within `max_edits`.

    Both inputs have `lookup` and `key` columns, and keys are only compared within the same lookup.
    `distance` is the Levenshtein distance in code points, 0 for equal keys. Rows with a null and
    duplicate rows are ignored.
    """

    def assign_tiles(blocks: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_tiles = {
            side: F.ceil(F.col(side) / TILE_KEYS) for side in (this_side, other_side)
        }
        return blocks.select(
            "lookup",
            "block",
            "key",
            F.pmod(F.xxhash64("key"), num_tiles[this_side]).alias(f"{this_side}_tile"),
            F.explode(F.sequence(F.lit(0), num_tiles[other_side] - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    sides = (
        side.select("lookup", "key").dropna().distinct() for side in (sought, listed)
    )
    blocks = union_all(list(_iter_comparable_blocks(*sides, max_edits)))
    reference_tiles = assign_tiles(blocks.filter("is_listed"), "listed", "sought")
    candidate_pairs = assign_tiles(
        blocks.filter("NOT is_listed"), "sought", "listed"
    ).join(
        reference_tiles.withColumnRenamed("key", "suggestion"),
        ["lookup", "block", "sought_tile", "listed_tile"],
    )
    distance = F.levenshtein("key", "suggestion", max_edits).alias("distance")
    return (
        candidate_pairs.select("lookup", "key", "suggestion", distance)
        .filter("distance >= 0")
        .distinct()
    )


def suggest_corrections(
    sought: DataFrame, listed: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return every `suggestion` and `distance` per `missed_key`, or one row with nulls if none."""
    listed = materialize(
        listed.select("lookup", "key").dropna().distinct(), "listed-keys"
    )
    sought = sought.select("lookup", "key").dropna().distinct()
    unmatched = materialize(
        sought.join(listed, ["lookup", "key"], "left_anti"), "missed-keys"
    )
    suggestions = unmatched.join(
        find_similar_keys(unmatched, listed, max_edits), ["lookup", "key"], "left"
    )
    return suggestions.withColumnRenamed("key", "missed_key")


def _build_lookup_keys(
    rows: DataFrame, lookup_name: str, parts: list[Column | str]
) -> DataFrame:
    """Concatenate `parts` into a '|'-delimited key, which is null if any part is null."""
    delimited_parts = [item for part in parts for item in (F.lit("|"), part)][1:]
    return rows.select(
        F.lit(lookup_name).alias("lookup"), F.concat(*delimited_parts).alias("key")
    )


def get_required_lookup_keys(
    missing_mechanisms: DataFrame, entries: DataFrame, *approvals: DataFrame
) -> DataFrame:
    """Return the keys that jobs look up in the mechanism, incidence and national sales tables."""
    return union_all(
        [
            _build_lookup_keys(missing_mechanisms, "mechanism", MECHANISM_KEY),
            _build_lookup_keys(entries, "incidence", list(map(F.lower, INCIDENCE_KEY))),
            *[
                _build_lookup_keys(rows, "sales", [F.lower("analog_brand_name")])
                for rows in approvals
            ],
        ]
    )


def listed_keys(
    mechanisms: DataFrame, incidence: DataFrame, national_sales: DataFrame
) -> DataFrame:
    """Return the keys that have a value in the mechanism, incidence and national sales tables."""
    valid_mechanisms = normalize_mechanism_keys(mechanisms).filter(
        "class_of_moa IS NOT NULL"
    )
    valid_incidence = incidence.filter(finite(F.col("incidence")).isNotNull())
    return union_all(
        [
            _build_lookup_keys(valid_mechanisms, "mechanism", MECHANISM_KEY),
            _build_lookup_keys(
                valid_incidence, "incidence", list(map(F.lower, INCIDENCE_KEY))
            ),
            _build_lookup_keys(
                national_sales.filter("sales IS NOT NULL"),
                "sales",
                [F.lower("product")],
            ),
        ]
    )
