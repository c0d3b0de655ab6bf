"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is r times its size contributes floor(r) guaranteed copies of every document.
The remainder is filled by a fixed-size sample without replacement. Each document has an inclusion
probability p proportional to its preference and a hash-based uniform value u, and is ranked by the
odds of u divided by the odds of p. The sample is the prefix of that ranking closest to the required
size, so a source misses its target by at most half a document.

Sizes are word counts by default. With `size=lit(1)` the sample has a fixed number of documents.
"""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.llm.documents import uniform, unnest_columns, word_count
from therapyflow.llm.ranks import with_exclusive_prefix_sums
from therapyflow.llm.tasks import store
from therapyflow.operators.skew import salted_join


@dataclass(frozen=True)
class SourceMix:
    """A mix of `share` times the corpus size, allocated by `weights` (`source`, `weight`).

    Each source's target is capped at `max_copies` times its size, and the excess is redistributed
    by weight. `preference` is the sampling weight within a source. It defaults to the square root
    of the size, so fragments are sampled less often than whole articles.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. A null text has size 0, and documents of size 0 get
    only the guaranteed copies. Documents without a positive preference are sampled last. Duplicate
    rows, and rows with equal or null ids, are separate documents with adjacent ranks.
    """

    weights: DataFrame
    share: float = 1.0
    max_copies: int = 2
    size: Column = field(default_factory=word_count)
    preference: Column | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.
        """
        sized_docs = self._sized(docs, F.struct("source"))
        copies = F.col("certain") + F.col("is_drawn").cast("int")
        return self._ranked(sized_docs, self._targets(sized_docs)).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "row.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated by its planned number of copies.

        Only ids and sizes are ranked. This gives a cutoff sort key per source, so the full rows
        can be compared with the cutoff without being shuffled for ranking.
        """
        sized_docs = self._sized(docs, F.struct("*"))
        targets = self._targets(sized_docs)
        sort_key = F.struct(*self._order())
        ranked = self._ranked(sized_docs.drop("row"), targets)
        ranked = store(
            ranked.select("source", "number", "is_drawn", sort_key.alias("order")),
            "ranks",
        )
        cutoffs = (
            ranked.filter("is_drawn")
            .groupBy("source")
            .agg(F.max("order").alias("last_drawn"))
        )
        # Duplicate rows share a sort key, so some rows tied at the cutoff may be outside the sample.
        unsampled = salted_join(ranked.filter("NOT is_drawn"), cutoffs, ["source"])
        excluded_ties = unsampled.filter("order = last_drawn").select(
            "number", F.lit(True).alias("spared")
        )

        rows = salted_join(
            sized_docs, targets.join(cutoffs, "source", "left"), ["source"]
        )
        rows = salted_join(rows, excluded_ties, ["number"], "left")
        is_sampled = (
            (F.col("size") > 0) & (sort_key <= F.col("last_drawn")) & F.isnull("spared")
        )
        copies = F.col("certain") + F.when(is_sampled, 1).otherwise(0)
        return unnest_columns(
            rows.select("row", F.explode(F.array_repeat(F.lit(0), copies)))
        )

    def _order(self) -> list[Column]:
        return [
            self._pareto_position().alias("position"),
            F.col("doc_id"),
            F.col("size"),
        ]

    def _ranked(self, sized_docs: DataFrame, targets: DataFrame) -> DataFrame:
        rows = salted_join(sized_docs, targets, ["source"])
        ranked = with_exclusive_prefix_sums(
            rows, F.col("source"), *self._order(), before=F.col("size")
        )
        midpoint = F.col("before") + F.col("size") / 2
        return ranked.withColumn(
            "is_drawn", (F.col("size") > 0) & (midpoint < F.col("sample_size"))
        )

    def _sized(self, docs: DataFrame, payload: Column) -> DataFrame:
        """Compute document sizes once, and wrap `source` in a struct for null-safe joins."""
        has_preference = self.preference is not None
        sized_docs = docs.select(
            payload.alias("row"),
            F.monotonically_increasing_id().alias("number"),
            "doc_id",
            F.struct("source").alias("source"),
            F.greatest(self.size.cast("long"), F.lit(0)).alias("size"),
            *([self.preference.alias("preference")] if has_preference else []),
        )
        preference = (
            F.nanvl("preference", F.lit(0.0)) if has_preference else F.sqrt("size")
        )
        return store(
            sized_docs.withColumn("preference", F.greatest(preference, F.lit(0.0))),
            "sizes",
        )

    def _targets(self, sized_docs: DataFrame) -> DataFrame:
        """Compute each source's size, target, number of guaranteed copies and sample size."""
        weights = self.weights.filter(F.col("weight") > 0).groupBy(
            F.struct("source").alias("source")
        )
        sources = sized_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        )
        sources = sources.join(
            weights.agg(F.sum("weight").alias("weight")), "source", "left"
        )
        columns = {
            "weight": F.coalesce(F.col("weight").cast("double"), F.lit(0.0)),
            "limit": F.col("source_size") * float(self.max_copies),
        }
        sources = store(sources.withColumns(columns), "sources")
        target = F.least("limit", F.col("weight") * self._size_per_weight(sources))
        guaranteed_copies = F.floor(target / F.greatest("source_size", F.lit(1))).cast(
            "int"
        )
        return sources.select(
            "source",
            "source_size",
            "preferred_size",
            target.alias("target"),
            guaranteed_copies.alias("certain"),
            (target - guaranteed_copies * F.col("source_size")).alias("sample_size"),
        )

    def _size_per_weight(self, sources: DataFrame) -> float:
        """Find the size per unit of weight by water-filling until no more sources hit their cap."""
        size_per_weight = 0.0
        prev_uncapped_count = math.inf
        while True:
            is_capped = F.col("weight") * size_per_weight >= F.col("limit")
            uncapped_count, uncapped_weight, remaining_size = sources.agg(
                F.count_if(~is_capped),
                F.sum(F.when(~is_capped, F.col("weight"))),
                F.sum("source_size") * self.share
                - F.sum(F.when(is_capped, F.col("limit")).otherwise(0.0)),
            ).first()
            if not uncapped_weight or uncapped_count >= prev_uncapped_count:
                return size_per_weight
            size_per_weight = remaining_size / uncapped_weight
            prev_uncapped_count = uncapped_count

    def _pareto_position(self) -> Column:
        """Return the Pareto ranking variable, mapped monotonically to the range 0 to 1.

        Documents with an inclusion probability of 1 or more fall in the first third, and those
        with zero probability in the last. For the rest, the odds are normalised by the source's
        mean odds to spread the values evenly.
        """
        u = uniform(F.lit(self.seed), F.col("doc_id").cast("long"), "size")
        probability = F.try_divide(
            F.col("sample_size") * F.col("preference"), "preferred_size"
        )
        mean_odds = F.try_divide(
            "sample_size", F.col("source_size") - F.col("sample_size")
        )
        odds_ratio = u / (1 - u) * (1 - probability) / probability * mean_odds
        position = (
            F.when(probability >= 1, u)
            .when(probability > 0, 2 - 1 / (1 + odds_ratio))
            .otherwise(2 + u)
        )
        return position / 3
