"""Compare sketch estimates with exact counts on test tables and inputs beyond sketch capacity."""

from itertools import combinations

from pytest import approx

from tests.support.frames import values
from therapyflow.operators import sketches
from therapyflow.queries import cohorts, deliveries, regimens


def test_approx_product_patients_matches_exact_counts(spark, odd_dir, odd_expected):
    exact_counts = odd_expected.query(
        """SELECT product, period, count(*) AS claim_rows, count(DISTINCT hvid) AS patients
           FROM named_claims JOIN current_batch USING (pt_batch_id),
                unnest(['all', year(date_service)::VARCHAR,
                        year(date_service) || ' Q' || quarter(date_service)]) periods (period)
           WHERE hvid IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        "named_claims",
        "current_batch",
    )
    assert values(deliveries.approx_product_patients(spark, odd_dir)) == [
        (
            row["product"],
            row["period"],
            row["claim_rows"],
            approx(row["patients"], abs=1),
        )
        for row in exact_counts.to_pylist()
    ]


def test_yearly_estimate_deduplicates_patients_across_quarters(spark):
    claims_df = spark.range(400_000).selectExpr(
        "'a' AS product",
        "string(id % 150000) AS hvid",
        "make_date(2020, 1 + 3 * int(id div 100000), 1) AS date_service",
    )
    estimates = dict(
        values(sketches.estimate_product_patients(claims_df), "period", "patients")
    )
    quarterly_counts = {f"2020 Q{quarter}": 100_000 for quarter in (1, 2, 3, 4)}
    assert estimates == approx(
        quarterly_counts | {"2020": 150_000, "all": 150_000}, rel=0.03
    )


def test_regimen_duration_percentiles_are_within_rank_tolerance(
    spark, odd_dir, odd_expected
):
    durations_by_key = {}
    for run in odd_expected["line_of_therapy"].to_pylist():
        key = (run["tumor"], run["lot_tag"], run["regimen"])
        durations_by_key.setdefault(key, []).append(run["regimen_days"])
    result_rows = regimens.approx_regimen_durations(spark, odd_dir).collect()
    assert {row[:3]: row.runs for row in result_rows} == {
        key: len(durations) for key, durations in durations_by_key.items()
    }
    for row in result_rows:
        durations = durations_by_key[row[:3]]
        for percentile in sketches.DURATION_PERCENTILES:
            estimate, rank = row[f"p{percentile}_days"], percentile / 100 * len(
                durations
            )
            assert estimate in durations
            assert sum(duration < estimate for duration in durations) <= rank + 1
            assert sum(duration <= estimate for duration in durations) >= rank - 1


def test_overlap_is_exact_for_small_cohorts(spark, odd_dir, odd_expected):
    members_pdf = odd_expected["patient_selection"].to_pandas().dropna()
    patients_by_tumor = members_pdf.groupby("tumor_group")["hvid"].agg(set).items()
    assert values(cohorts.approx_cohort_overlap(spark, odd_dir)) == [
        (tumor_a, tumor_b, len(a), len(b), len(a | b), len(a & b))
        for (tumor_a, a), (tumor_b, b) in combinations(patients_by_tumor, 2)
    ]


def test_overlap_is_within_tolerance_for_large_cohorts(spark):
    members_df = spark.range(300_000).selectExpr(
        "string(id) AS hvid",
        """explode(CASE id % 3 WHEN 0 THEN array('a') WHEN 1 THEN array('a', 'b')
                   ELSE array('c') END) AS tumor_group""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in sketches.estimate_cohort_overlap(members_df).collect()
    }
    assert estimates == {
        ("a", "b"): approx((200_000, 100_000, 200_000, 100_000), rel=0.04),
        ("a", "c"): approx((200_000, 100_000, 300_000, 0), rel=0.04),
        ("b", "c"): approx((100_000, 100_000, 200_000, 0), rel=0.04),
    }


def test_heavy_hitter_patients_match_exact_counts(spark, data_dir, expected):
    exact_counts = expected.query(
        """SELECT source, pt_batch_id, hvid,
                  sum(count(*)) OVER (PARTITION BY source, pt_batch_id)::BIGINT AS total, count(*)
           FROM stacked_feeds WHERE hvid IS NOT NULL GROUP BY 1, 2, 3
           QUALIFY count(*) >= 0.0075 * total ORDER BY ALL""",
        "stacked_feeds",
    )
    result_df = deliveries.approx_heavy_patients(spark, data_dir)
    assert values(result_df) == [
        tuple(row.values()) for row in exact_counts.to_pylist()
    ]


def test_heavy_hitters_are_detected_in_high_cardinality_input(spark):
    feeds_df = spark.range(1_000_000).selectExpr(
        "'MX' AS source",
        "'1' AS pt_batch_id",
        """CASE WHEN id % 1000 < 11 THEN 'heavy' WHEN id % 1000 < 15 THEN 'medium'
                ELSE string(id) END AS hvid""",
    )
    actual = values(
        sketches.find_heavy_hitter_patients(feeds_df), "hvid", "estimated_rows"
    )
    assert actual == [("heavy", approx(11_000, abs=500))]
