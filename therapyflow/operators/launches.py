"""Market entry model: each brand's target share in each market over time.

A market is an indication, line and segment, and an entry is a brand in a market. An entry's targets
change whenever its market gains an entrant or its brand enters another market. Both histories are
aggregated into a timeline array with one element per approval date. This bounds the array size by
the number of distinct dates and avoids a self-join on entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.numbers import finite
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import (
    materialize_if_large,
    salted_join,
    repartition_by_keys,
)
from therapyflow.rules import DEFAULT_RULES, EntrantProfile, Rules
from therapyflow.sources.schemas import ENTRY_KEY, MARKET_KEY

ENTRY_DETAIL_COLUMNS = [
    "tumor_group",
    "analog_molecule_name",
    "mono_doublet_triplet",
    "efficacy_vs_previous_entrant",
]
INCIDENCE_KEY = ["tumor_group", *MARKET_KEY]
TARGET_COLUMNS = ["market_share", "uptake_curve", "time_to_peak"]


def launch_entries(
    launches: DataFrame, incidence: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each entry's first approval with its market's incidence and an `in_window` flag."""
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in ENTRY_DETAIL_COLUMNS)
    join_key_exprs = [f"lower({name}) AS {name}_key" for name in INCIDENCE_KEY]
    join_keys = [f"{name}_key" for name in INCIDENCE_KEY]
    first_approvals = (
        launches.dropna(subset=[*ENTRY_KEY, "approval_date"])
        .groupBy(*ENTRY_KEY)
        .agg(F.expr(f"min(struct(approval_date, {nulls_last})) AS first"))
        .select(*ENTRY_KEY, "first.*")
        .selectExpr(*ENTRY_KEY, *ENTRY_DETAIL_COLUMNS, "approval_date", *join_key_exprs)
    )
    market_incidence = (
        incidence.selectExpr(*join_key_exprs, "incidence")
        .groupBy(*join_keys)
        .agg(F.max(finite(F.col("incidence"))).alias("incidence"))
    )
    in_window = F.col("approval_date").between(
        rules.first_approval, rules.last_approval
    )
    joined = salted_join(
        materialize_if_large(first_approvals, "entries"),
        market_incidence,
        join_keys,
        "left",
    )
    return joined.drop(*join_keys).withColumn("in_window", in_window)


def launch_calendar(entries: DataFrame) -> DataFrame:
    """Count entries, brands and markets for each approval date in the approval window."""
    modelled_entries = entries.filter("in_window")
    first_approval = F.min("approval_date").over(Window.partitionBy(*MARKET_KEY))
    by_market = (
        modelled_entries.groupBy(*MARKET_KEY, "approval_date")
        .agg(F.count("*").alias("entries"))
        .select(
            "approval_date",
            "entries",
            (F.col("approval_date") == first_approval).alias("opens"),
        )
    )
    by_brand = modelled_entries.select("approval_date", "analog_brand_name").distinct()
    by_date = union_all([by_market, by_brand]).groupBy("approval_date")
    # Aggregation leaves one row per approval date, so an unpartitioned window is cheap.
    date_window = Window.orderBy("approval_date")
    return by_date.agg(
        F.sum("entries").alias("entries"),
        F.count("analog_brand_name").alias("brands"),
        F.count("opens").alias("markets"),
        F.count_if("opens").alias("new_markets"),
    ).select(
        "approval_date",
        F.row_number().over(date_window).alias("date_no"),
        "entries",
        "brands",
        "markets",
        "new_markets",
        F.sum("entries").over(date_window).alias("entries_so_far"),
    )


def _with_timeline(
    entries: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `timeline`, a sorted array of the entry's `changes` on or after its approval date."""
    element = F.struct("change_date", *changes.drop("change_date", *keys).columns)
    timelines = changes.groupBy(*keys).agg(
        F.sort_array(F.collect_list(element)).alias("timeline")
    )
    return salted_join(
        repartition_by_keys(entries, ENTRY_KEY), timelines, keys
    ).withColumn(
        "timeline", F.expr("filter(timeline, it -> it.change_date >= approval_date)")
    )


def epi_proportions(entries: DataFrame) -> DataFrame:
    """Compute each entry's proportion of its brand's total incidence at each brand approval.

    Approvals before the approval window count towards the total but produce no output rows.
    """
    brand_window = Window.partitionBy("analog_brand_name").orderBy("approval_date")
    totals = (
        entries.groupBy("analog_brand_name", "approval_date", "in_window")
        .agg(F.sum("incidence").alias("added"))
        .withColumn("total", F.sum("added").over(brand_window))
        .filter("in_window")
        .selectExpr("analog_brand_name", "approval_date AS change_date", "total")
    )
    return (
        _with_timeline(entries.filter("in_window"), totals, ["analog_brand_name"])
        .selectExpr(*ENTRY_KEY, "incidence", "inline(timeline)")
        .selectExpr(
            *ENTRY_KEY, "change_date", "try_divide(incidence, total) AS epi_proportion"
        )
    )


def _target_struct(profile: EntrantProfile) -> Column:
    return F.expr(f"""named_struct('market_share', double({profile.market_share}),
                         'uptake_curve', bigint({profile.uptake_curve}),
                         'time_to_peak', int({profile.time_to_peak}))""")


def entry_shares(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each entry's target share at its approval and every later approval in its market.

    An entrant with share p scales each incumbent's share by 1 - p. An entry's share is therefore
    its initial p times (1 - p_k) ** n_k for each entrant profile k, where n_k is the number of later
    entrants with that profile. Each n_k is a difference of running counts, so all dates can be
    computed at once rather than iteratively.
    """
    profiles = [rules.other_entrant, *rules.entrants_by_efficacy.values()]
    profile_indices = range(len(profiles))
    efficacies = F.lit(list(rules.entrants_by_efficacy)).cast("array<string>")
    position = F.array_position(efficacies, F.col("efficacy_vs_previous_entrant"))
    entrants = entries.filter("in_window").select(
        *ENTRY_KEY,
        "approval_date",
        F.coalesce(position, F.lit(0)).cast("int").alias("kind"),
    )

    market_window = Window.partitionBy(*MARKET_KEY).orderBy("change_date")
    running_counts = (
        entrants.groupBy(*MARKET_KEY, F.col("approval_date").alias("change_date"))
        .agg(*[F.expr(f"count_if(kind = {i}) AS new_{i}") for i in profile_indices])
        .select(
            *MARKET_KEY,
            "change_date",
            *[
                F.sum(f"new_{i}").over(market_window).alias(f"entered_{i}")
                for i in profile_indices
            ],
        )
    )

    later_same_day_window = (
        Window.partitionBy(*MARKET_KEY, "approval_date")
        .orderBy(F.desc("analog_brand_name"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_tie_counts = entrants.withColumns(
        {
            f"later_{i}": F.expr(f"count_if(kind = {i})").over(later_same_day_window)
            for i in profile_indices
        }
    )
    with_entry_counts = _with_timeline(
        with_tie_counts, running_counts, MARKET_KEY
    ).selectExpr(
        "*",
        *[f"timeline[0].entered_{i} - later_{i} AS own_{i}" for i in profile_indices],
    )

    entry_order = F.expr(" + ".join(f"own_{i}" for i in profile_indices)).cast("int")
    target = F.when(entry_order == 1, _target_struct(rules.first_entrant)).otherwise(
        F.get(F.array(*map(_target_struct, profiles)), F.col("kind"))
    )
    dilution_factor = " * ".join(
        f"pow(1 - double({profile.market_share}), entered_{i} - own_{i})"
        for i, profile in enumerate(profiles)
    )
    return (
        with_entry_counts.withColumns({"entry_order": entry_order, "target": target})
        .selectExpr("*", "inline(timeline)")
        .selectExpr(
            *ENTRY_KEY,
            "change_date",
            "entry_order",
            f"target.market_share * {dilution_factor} AS market_share",
            "target.uptake_curve",
            "target.time_to_peak",
        )
    )


def get_latest_shares(shares: DataFrame) -> DataFrame:
    """Return each entry's latest target share alongside its initial share."""
    return shares.groupBy(*ENTRY_KEY, "entry_order").agg(
        F.min("change_date").alias("approval_date"),
        F.min_by("market_share", "change_date").alias("entry_share"),
        F.max("change_date").alias("last_change_date"),
        F.max_by("market_share", "change_date").alias("market_share"),
    )


def share_change_log(shares: DataFrame, proportions: DataFrame) -> DataFrame:
    """Return each entry's target and incidence weight for every date on which either changes."""
    changes = union_all(
        [
            shares.select(
                *ENTRY_KEY, "change_date", F.struct(*TARGET_COLUMNS).alias("target")
            ),
            # Wrap the weight in a struct so that the forward fill preserves a change to null.
            proportions.select(
                *ENTRY_KEY, "change_date", F.struct("epi_proportion").alias("weight")
            ),
        ]
    )
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("change_date")
    return (
        repartition_by_keys(changes, ENTRY_KEY)
        .groupBy(*ENTRY_KEY, "change_date")
        .agg(F.max("target").alias("target"), F.max("weight").alias("weight"))
        .select(
            *ENTRY_KEY,
            "change_date",
            F.last("target", ignorenulls=True).over(entry_window).alias("target"),
            F.last("weight", ignorenulls=True).over(entry_window).alias("weight"),
            F.expr("target IS NOT NULL AS share_changed"),
        )
        .select(*ENTRY_KEY, "change_date", "target.*", "weight.*", "share_changed")
    )
