"""Point-in-time URL filtering against block and allow lists, as of each page's fetch date.

A list is a log of dated entries: `list_name`, `pattern`, `action` ('block', 'allow' or 'remove'),
`effective_date` and, optionally, `expires_date`. A pattern is a domain with an optional path, and
also matches subdomains and subpaths. Scheme, user, port, query and fragment are ignored, and hosts
are case-insensitive. Days begin at midnight UTC.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.llm.documents import unnest_columns, nest_columns
from therapyflow.llm.tasks import partition_count, store
from therapyflow.operators.skew import SALTS_PER_PARTITION, salted_join

# In ascending precedence; breaks ties between same-day entries and equally specific patterns.
ACTIONS = ["remove", "allow", "block"]
HOST_AND_PATH_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {
        "labels": F.array_remove(F.split(F.lower(host), r"\."), ""),
        "segments": F.array_remove(F.split(path, "/"), ""),
    }


def _build_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _action_precedence(action: Column) -> Column:
    return F.array_position(F.lit(ACTIONS), action)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_to`) interval of each action per list and normalised pattern.

    An entry is valid until it expires or the next entry for its pattern takes effect. A null
    `valid_to` is open-ended. Same-day entries are deduplicated by precedence (block, then allow,
    then remove), then by latest expiry. Entries without a host, a date or a known action are
    ignored. A null `list_name` is treated as a separate list.
    """
    action = F.lower(F.trim("action"))
    expires = (
        F.col("expires_date") if "expires_date" in entries.columns else F.lit(None)
    )
    expires = expires.try_cast("date")
    url_parts = _parse_url(F.col("pattern"))
    entry = F.struct(
        _action_precedence(action),
        F.isnull(expires),
        expires.alias("expires"),
        action.alias("action"),
    )
    day = F.col("effective_date").try_cast("date")
    daily_entries = (
        entries.filter(
            action.isin(ACTIONS) & day.isNotNull() & (F.size(url_parts["labels"]) > 0)
        )
        .groupBy(
            "list_name",
            _build_pattern(**url_parts).alias("pattern"),
            day.alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    # A pattern has at most one row per day, so the date range bounds each window partition.
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    intervals = daily_entries.select(
        "list_name",
        "pattern",
        "entry.action",
        "valid_from",
        F.least(next_valid_from, "entry.expires").alias("valid_to"),
    )
    is_nonempty = F.isnull("valid_to") | (F.col("valid_from") < F.col("valid_to"))
    return intervals.filter((F.col("action") != "remove") & is_nonempty)


def _match_rules(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each `visit` to every `rule` (list and pattern) matching its URL, regardless of date."""
    pattern_parts = _parse_url(F.col("pattern"))
    max_labels, max_segments = intervals.agg(
        *[F.coalesce(F.max(F.size(part)), F.lit(1)) for part in pattern_parts.values()]
    ).first()
    labels = F.col("labels")
    segments = F.col("segments")
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    prefix_lengths = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments))
    )
    pattern = _build_pattern(
        F.slice(labels, -F.col("suffix"), "suffix"), F.slice(segments, 1, "prefix")
    )
    candidates = (
        visits.withColumns(_parse_url(F.col("visit.url")))
        .filter(F.size(labels) > 0)
        .withColumn("suffix", F.explode(suffix_lengths))
        .withColumn("prefix", F.explode(prefix_lengths))
        .withColumns({"pattern": pattern, "specificity": F.struct("suffix", "prefix")})
        .select("visit", "pattern", "specificity")
    )
    rules = intervals.select("pattern", "rule").distinct()
    return salted_join(candidates, rules, ["pattern"]).drop("pattern")


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the `matches` whose rule has an `interval` that is active on the visit date.

    A rule's visits and intervals are unioned and ordered by date, and the latest interval is
    forward-filled onto each visit. Hot rules, those with more than one bucket's share of the rows,
    are salted across several window partitions. The bucket count bounds the number of hot rules.
    """
    num_buckets = SALTS_PER_PARTITION * partition_count(matches)
    rows_per_bucket = max(math.ceil(matches.count() / num_buckets), 1)
    salts = matches.groupBy("rule").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("salts")
    )
    hot_rules = F.broadcast(salts.filter(F.col("salts") > 1))
    salts = F.coalesce("salts", F.lit(1))
    salted_visits = matches.join(hot_rules, "rule", "left").withColumns(
        {"salt": F.pmod(F.xxhash64("visit"), salts), "day": F.col("visit.day")}
    )
    salted_intervals = intervals.join(hot_rules, "rule", "left").select(
        "rule",
        F.explode(F.sequence(F.lit(0), salts - 1)).alias("salt"),
        F.col("valid_from").alias("day"),
        F.struct("action", "valid_from", "valid_to").alias("interval"),
    )
    window = Window.partitionBy("rule", "salt").orderBy("day", F.isnull("interval"))
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = salted_visits.unionByName(salted_intervals, allowMissingColumns=True)
    filled = timeline.withColumn(
        "interval", F.last("interval", ignorenulls=True).over(frame)
    )
    is_inactive = F.coalesce(
        F.col("interval.valid_to") <= F.col("day"), F.isnull("interval")
    )
    return filled.filter(F.isnotnull("visit") & ~is_inactive)


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `kept` flag and the deciding list entry to each capture (`url`, `fetched_at`).

    The entry columns are `list_name`, `pattern`, `action`, `valid_from` and `valid_to`;
    `active_entries` counts all entries that applied. Precedence goes to the longest domain, then
    the longest path, then block over allow, then the greatest list name. Unmatched captures,
    including those without a host or timestamp, are kept. Duplicate rows are preserved.
    """
    intervals = build_validity_intervals(entries).withColumn(
        "rule", F.struct("list_name", "pattern")
    )
    intervals = store(intervals, "intervals")
    seconds = F.unix_seconds(F.col("fetched_at").try_cast("timestamp"))
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    rows = nest_columns(captures, visit=F.struct("url", day.alias("day")))
    visits = rows.select("visit").filter(F.isnotnull("visit.day")).distinct()
    active = _as_of_join(store(_match_rules(visits, intervals), "matches"), intervals)

    priority = F.struct(
        "specificity", _action_precedence(F.col("interval.action")), "rule", "interval"
    )
    decisions = active.groupBy("visit").agg(
        F.max(priority).alias("by"), F.count("*").alias("count")
    )
    return unnest_columns(
        salted_join(rows, decisions, ["visit"], "left"),
        kept=~F.col("by.interval.action").eqNullSafe("block"),
        **{name: F.col("by.rule")[name] for name in ("list_name", "pattern")},
        **{
            name: F.col("by.interval")[name]
            for name in ("action", "valid_from", "valid_to")
        },
        active_entries=F.zeroifnull("count"),
    )
