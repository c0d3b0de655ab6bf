"""Tests for validity intervals and the as-of join. All hosts and lists are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from tests.support.frames import assert_df_equal, make_df, values
from tests.support.plain import ReferenceSql
from therapyflow.llm.queries import CAPTURE_VERDICTS_SQL, capture_verdicts
from therapyflow.llm.url_lists import apply_url_lists, build_validity_intervals

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_date date, expires_date date"
CAPTURES_SCHEMA = "row int, url string, fetched_at timestamp"
LIST_CHANGE_LOG = [
    ("spam", "Bad.test", "block", "2020-01-10", None),
    ("spam", "bad.test.", "remove", "2020-02-01", None),
    ("spam", "bad.test", "remove", "2020-03-01", None),
    ("spam", "bad.test", " BLOCK", "2020-03-01", "2020-03-05"),
    ("spam", "bad.test", "block", "2020-03-01", "2020-04-01"),
    ("spam", "bad.test", "block", "2020-03-01", "2020-04-01"),
    (None, "https://bad.test/news/", "allow", "2020-01-20", None),
    ("legal", "www.bad.test", "block", "2020-01-25", "2020-01-26"),
    ("legal", "[::1]", "block", "2020-01-01", None),
    ("legal", "late.test", "block", "2020-01-25", "2020-01-25"),
    ("legal", "other.test", "flag", "2020-01-01", None),
    ("legal", "other.test", None, "2020-01-01", None),
    ("legal", "other.test", "block", None, None),
    ("legal", None, "block", "2020-01-01", None),
    ("legal", "/news", "block", "2020-01-01", None),
]


def test_builds_validity_intervals_from_change_log(spark):
    assert values(
        build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, LIST_CHANGE_LOG))
    ) == [
        (None, "bad.test/news", "allow", "2020-01-20", None),
        ("legal", "[::1]", "block", "2020-01-01", None),
        ("legal", "www.bad.test", "block", "2020-01-25", "2020-01-26"),
        ("spam", "bad.test", "block", "2020-01-10", "2020-02-01"),
        ("spam", "bad.test", "block", "2020-03-01", "2020-04-01"),
    ]


def test_captures_match_entries_active_on_fetch_date(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    cases = [
        ("http://bad.test/", "2020-01-09 23:59:59", True, None, 0),
        ("http://bad.test/", "2020-01-10 00:00:00", False, "bad.test", 1),
        ("http://bad.test/", "2020-01-10 00:00:00", False, "bad.test", 1),
        ("http://bad.test/", "2020-02-01 00:00:00", True, None, 0),
        (
            "HTTPS://user@M.BAD.test:8080?q=1",
            "2020-03-31 12:00:00",
            False,
            "bad.test",
            1,
        ),
        ("bad.test", "2020-04-01 00:00:00", True, None, 0),
        ("http://bad.test/news/1#top", "2020-01-19 12:00:00", False, "bad.test", 1),
        ("http://bad.test/news/1#top", "2020-01-20 12:00:00", True, "bad.test/news", 2),
        ("http://bad.test/newsletter", "2020-01-20 12:00:00", False, "bad.test", 1),
        ("http://www.bad.test/news", "2020-01-25 12:00:00", False, "www.bad.test", 3),
        ("http://notbad.test/?to=bad.test", "2020-01-20 12:00:00", True, None, 0),
        ("http://bad.test@other.test/", "2020-01-20 12:00:00", True, None, 0),
        (
            f"//{'a.' * 9000}bad.test{'/b' * 9000}",
            "2020-01-20 12:00:00",
            False,
            "bad.test",
            1,
        ),
        ("http://[::1]:80/", "2099-01-01 00:00:00", False, "[::1]", 1),
        ("http://bad.test/", None, True, None, 0),
        ("", "2020-01-20 12:00:00", True, None, 0),
        (None, "2020-01-20 12:00:00", True, None, 0),
    ]
    rows = [
        (row_id, url, fetched_at and datetime.fromisoformat(f"{fetched_at}Z"))
        for row_id, (url, fetched_at, *_) in enumerate(cases)
    ]
    captures = make_df(spark, CAPTURES_SCHEMA, rows).withColumns(
        {"kept": F.lit("x"), "visit": F.lit("x")}
    )
    verdicts_df = apply_url_lists(
        captures,
        make_df(spark, ENTRIES_SCHEMA, LIST_CHANGE_LOG).withColumn("rule", F.lit("x")),
    )
    actual = values(verdicts_df, "row", "kept", "pattern", "active_entries", "visit")
    assert actual == [(row_id, *case[2:], "x") for row_id, case in enumerate(cases)]


def test_handles_skewed_host_with_long_change_history(spark, as_if_large):
    rng = random.Random(0)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    history = {
        day: rng.choice(["block", "allow", "remove"]) for day in range(0, 900, 3)
    }
    change_log = [
        ("a", "busy.test", action, date(2020, 1, 1) + timedelta(day))
        for day, action in history.items()
    ]
    days = [rng.randrange(900) for _ in range(2000)]
    rows = [
        (row_id, f"//busy.test/{row_id}", start + timedelta(day))
        for row_id, day in enumerate(days)
    ]
    entries = make_df(spark, ENTRIES_SCHEMA, change_log).drop("expires_date")
    actual = values(
        apply_url_lists(make_df(spark, CAPTURES_SCHEMA, rows), entries), "row", "kept"
    )
    assert actual == [
        (row_id, history[day - day % 3] != "block") for row_id, day in enumerate(days)
    ]


def reference_verdict(url: str, day: date, change_log: list[tuple]) -> tuple:
    """Replay the change log up to `day` and match the URL against every active entry."""
    latest_entries = {
        entry[:2]: entry
        for entry in sorted(change_log, key=lambda e: e[3])
        if entry[3] <= day
    }
    host, *path = url.split("//")[1].split("/")
    active = []
    for name, pattern, action, _, expires in latest_entries.values():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if is_match and action != "remove" and (expires is None or day < expires):
            active.append(
                (domain.count("."), len(prefix), action == "block", name, pattern)
            )
    *_, blocked, name, pattern = max(active, default=(False, None, None))
    return not blocked, name, pattern, len(active)


def test_verdicts_match_change_log_replay_and_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2020, 1, 1, 18, tzinfo=UTC)
    hosts = [
        f"{subdomain}{site}.test"
        for site in ("a", "b", "ba")
        for subdomain in ("", "www.", "m.www.")
    ]
    urls = [host + path for host in hosts for path in ("", "/x", "/xy", "/x/y")]
    change_log = [
        (
            name,
            pattern,
            rng.choice(["block", "allow", "remove"]),
            day,
            rng.choice([None, expires]),
        )
        for name in ("legal", "spam")
        for pattern in rng.sample(urls, 15)
        for day in (
            start.date() + timedelta(offset) for offset in rng.sample(range(100), 5)
        )
        for expires in [day + timedelta(rng.randrange(30))]
    ]
    fetch_times = [start + timedelta(rng.randrange(-5, 120)) for _ in range(1500)]
    rows = [
        (page_id, f"https://{rng.choice(urls)}", fetched_at)
        for page_id, fetched_at in enumerate(fetch_times)
    ]
    captures = make_df(spark, CAPTURES_SCHEMA, rows).withColumnRenamed("row", "page_id")
    entries = make_df(spark, ENTRIES_SCHEMA, change_log)
    verdicts_df = capture_verdicts(captures, entries)
    actual = values(
        verdicts_df, "page_id", "kept", "list_name", "pattern", "active_entries"
    )
    assert actual == [
        (page_id, *reference_verdict(url, fetched_at.date(), change_log))
        for page_id, url, fetched_at in rows
    ]

    reference_sql = ReferenceSql(tmp_path)
    reference_sql.database.register("captures", captures.toArrow())
    reference_sql.database.register("list_entries", entries.toArrow())
    expected = reference_sql.query(CAPTURE_VERDICTS_SQL).drop_columns("fetched_at")
    assert_df_equal(verdicts_df.drop("fetched_at"), expected)


def test_handles_empty_inputs(spark):
    captures = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(1, "http://bad.test", datetime(2020, 1, 20, tzinfo=UTC))],
    )
    assert values(
        apply_url_lists(captures, make_df(spark, ENTRIES_SCHEMA, [])), "kept"
    ) == [(True,)]
    assert apply_url_lists(
        captures.limit(0), make_df(spark, ENTRIES_SCHEMA, LIST_CHANGE_LOG)
    ).isEmpty()
