"""Validate the models against brute-force baselines and held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support.frames import assert_df_equal, make_df, values
from therapyflow import Inputs
from therapyflow.models import forecast, neighbours, next_line, shapes, tumor_classifier
from therapyflow.models.peak_share import predict_peak_shares
from therapyflow.models.remaining_therapy import expected_remaining_therapy
from therapyflow.plans import MarketPlan
from therapyflow.queries import predictions
from therapyflow.sources.schemas import ENTRY_KEY, MARKET_KEY


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of the largest test dataset, the only one big enough to measure accuracy."""
    return str(data_root / "sf0.1")


def make_shapes_df(spark, points):
    rows = [(str(index), point.tolist()) for index, point in enumerate(points)]
    return make_df(spark, "analog string, shape array<double>", rows)


def make_s_curves(count):
    """Generate noisy S-curves with different uptake timing, each normalized by its peak."""
    rng = np.random.default_rng(5)
    curves = 1 / (1 + np.exp(rng.uniform(1, 5, (count, 1)) - 0.5 * np.arange(12)))
    noisy = curves * rng.lognormal(0, 0.1, curves.shape)
    return noisy / noisy.max(axis=1, keepdims=True)


def test_approximate_neighbours_are_accurate_with_many_duplicates(spark):
    points = make_s_curves(3000)
    points[:1000] = points[0]
    result = neighbours.find_nearest_shapes(
        make_shapes_df(spark, points), block=16, task_rows=5000
    )
    result = result.toPandas().astype({"analog": int, "neighbour": int})
    exact = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[:6] for point in points]
    )
    assert (
        len(result)
        == len(result.drop_duplicates(["analog", "neighbour"]))
        == 5 * len(points)
    )
    assert (result.analog != result.neighbour).all()
    distances = np.linalg.norm(points[result.analog] - points[result.neighbour], axis=1)
    np.testing.assert_allclose(result.distance, distances)
    assert (
        result.distance <= 1.25 * exact[result.analog, result.neighbour_rank]
    ).mean() > 0.95


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_input_yields_all_neighbour_pairs_and_singleton_clusters(spark, count):
    shapes_df = make_shapes_df(spark, make_s_curves(count))
    assert neighbours.find_nearest_shapes(shapes_df).count() == count * (count - 1)
    assert (
        shapes.cluster_shapes(shapes_df).select("cluster_no").distinct().count()
        == count
    )


@pytest.fixture(scope="module")
def observed_shapes(expected):
    aligned = expected["launch_aligned_sales"].to_pandas()
    series = aligned.pivot(index="analog", columns="quarter_no", values="sales")
    series = series.loc[:, :11].dropna()
    return series.div(series.max(axis=1), axis=0)


def test_neighbours_among_observed_shapes_are_exact(spark, data_dir, observed_shapes):
    points = observed_shapes
    expected_rows = [
        (analog, rank, approx(distance))
        for analog, point in points.iterrows()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(points - point, axis=1))[1:6], 1
        )
    ]
    result = predictions.nearest_sales_analogs(spark, data_dir)
    assert values(result, "analog", "neighbour_rank", "distance") == expected_rows


def test_clustering_recovers_synthetic_clusters(spark):
    true_labels = np.arange(400) % 10
    points = np.eye(12)[true_labels] + np.random.default_rng(6).normal(
        0, 0.03, (400, 12)
    )
    points[200:] = points[:200]
    clustered = shapes.cluster_shapes(make_shapes_df(spark, points))
    result = shapes.with_centroid_distance(
        clustered, shapes.compute_cluster_means(clustered)
    ).toPandas()
    assert set(result.cluster_no) == set(range(1, 11))
    for _, cluster in result.groupby("cluster_no"):
        members = cluster.analog.astype(int)
        assert len(set(true_labels[members])) == 1 and set(cluster.cluster_size) == {40}
        distances = np.linalg.norm(
            points[members] - points[members].mean(axis=0), axis=1
        )
        np.testing.assert_allclose(cluster.distance, distances)


def best_kmeans_cost(points, num_clusters):
    """Return the lowest sum of squared distances over many random k-means restarts."""
    rng, best_cost = np.random.default_rng(7), np.inf
    for _ in range(300):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(10):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, sq_distances.min(axis=1).sum())
    return best_cost


def test_clustering_cost_on_observed_shapes_is_near_best_kmeans(
    spark, data_dir, observed_shapes
):
    result = predictions.uptake_shape_clusters(spark, data_dir).toPandas()
    assert sorted(result.analog) == list(observed_shapes.index)
    assert (result.distance**2).sum() < 1.25 * best_kmeans_cost(
        observed_shapes.to_numpy(), 10
    )


@pytest.mark.parametrize("kind", ["observed", "s-curves"])
def test_outliers_do_not_cause_empty_clusters(spark, observed_shapes, kind):
    if kind == "observed":
        inliers = observed_shapes.to_numpy()
        outliers = np.ones((2, 12))
        outliers[:, 5] = -50, -2000
    else:
        midpoints, widths = (
            np.random.default_rng(8).uniform([2, 0.5], [9, 3], (200, 2)).T[..., None]
        )
        inliers, outliers = np.split(
            1 / (1 + np.exp((midpoints - np.arange(12)) / widths)), [198]
        )
        outliers[:, 5] = -20, -500
    inliers = np.concatenate([inliers[:10], inliers])
    clustered = shapes.cluster_shapes(
        make_shapes_df(spark, np.concatenate([inliers, outliers]))
    )
    result = shapes.with_centroid_distance(
        clustered, shapes.compute_cluster_means(clustered)
    ).toPandas()
    labels = (
        result.set_index(result.analog.astype(int)).sort_index().cluster_no.tolist()
    )
    assert set(labels) == set(range(1, 11)) and labels[:10] == labels[10:20]
    assert (result.distance**2).sum() < 1.25 * best_kmeans_cost(inliers, 8)


def test_centroid_refinement_adds_missing_clusters_by_splitting(spark):
    points = np.repeat(np.eye(12)[:4] * [[1], [2], [3], [4]], 5, axis=0)
    centroids = shapes._refine_centroids(
        make_shapes_df(spark, points), [[0.0] * 12, [99.0] * 12], 10
    )
    assert sorted(centroids) == np.unique(points, axis=0).tolist()


def make_quarterly_sales_df(spark, **sales_by_product):
    rows = [
        (product, f"{2020 + index // 4} Q{index % 4 + 1}", float(sales))
        for product, series in sales_by_product.items()
        for index, sales in enumerate(series)
        if sales is not None
    ]
    return make_df(
        spark, "analog string, calendar_quarter string, tot_sales double", rows
    )


def test_forecast_ignores_spikes_and_does_not_train_on_holdout_year(spark):
    sales = make_quarterly_sales_df(
        spark,
        steady=[50, 50, None, 50, 50, 50, 50, 5000, 1, 2, None, 4],
        once=[7],
        returned=[-3, 0],
        too_new=[None] * 8 + [1, 1, 1, 1],
    )
    result = forecast.forecast_sales(sales).where("horizon > 2")
    assert values(
        result, "product", "calendar_quarter", "actual", "baseline", "forecast"
    ) == [
        ("once", "2022 Q3", None, 7, approx(7)),
        ("once", "2022 Q4", None, 7, approx(7)),
        ("returned", "2022 Q3", None, 0, 0),
        ("returned", "2022 Q4", None, 0, 0),
        ("steady", "2022 Q3", None, 5000, approx(50)),
        ("steady", "2022 Q4", 4, 5000, approx(50)),
    ]


def test_forecast_extrapolates_trend(spark):
    sales = make_quarterly_sales_df(
        spark, falling=[0.9**quarter for quarter in range(8)]
    )
    result = forecast.forecast_sales(sales, held_out=0, horizon=1)
    assert values(result, "calendar_quarter", "forecast") == [
        ("2022 Q1", approx(0.9**8, rel=0.01))
    ]


def test_forecast_uses_older_history_and_growth_cap_is_configurable(spark):
    recent = [100, 131, 92, 118, 97, 125, 88, 109, 135, 94, 121, 103]
    histories = {"rose": [1] * 12 + recent, "fell": [10_000] * 12 + recent}
    sales = make_quarterly_sales_df(
        spark, **histories, doubling=[2**quarter for quarter in range(24)]
    )
    capped, uncapped = (
        dict(values(forecast.forecast_sales(sales, 0, 1, trend), "product", "forecast"))
        for trend in (
            forecast.TrendParams(),
            forecast.TrendParams(max_growth=float("inf")),
        )
    )
    assert capped["rose"] > capped["fell"]
    assert capped["doubling"] < uncapped["doubling"] == approx(2 ** (23 + 0.95))


def test_forecast_beats_last_value_baseline(spark, large_dir):
    result = predictions.sales_forecast(spark, large_dir).toPandas()
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    with_sales = result[result.actual > 0]
    errors = (
        (with_sales[["forecast", "baseline"]].div(with_sales.actual, axis=0) - 1)
        .abs()
        .median()
    )
    assert errors.forecast < 0.85 * errors.baseline


def test_remaining_therapy_handles_cyclic_transitions(spark):
    paths = {"p": ["a", "b", "a"], "q": ["a"], "r": ["c"]}
    lines = make_df(
        spark,
        "tumor string, hvid string, lot int, first_regimen string, treated_days long",
        [
            ("t", patient, lot, regimen, {"a": 10, "b": 30, "c": 5}[regimen])
            for patient, path in paths.items()
            for lot, regimen in enumerate(path, 1)
        ],
    )
    assert values(expected_remaining_therapy(lines)) == [
        ("t", "a", 3, approx(2 / 3), approx(2), approx(30)),
        ("t", "b", 1, 0, approx(3), approx(60)),
        ("t", "c", 1, 1, approx(1), approx(5)),
    ]


def test_remaining_therapy_from_first_lines_sums_to_observed_totals(
    spark, data_dir, expected
):
    lines = (
        expected["patient_lines"]
        .to_pandas()
        .rename(columns={"first_regimen": "regimen"})
    )
    result = predictions.expected_remaining_therapy(spark, data_dir).toPandas()
    first_lines = lines[lines.lot == 1].merge(result, on=["tumor", "regimen"])
    assert first_lines.expected_lines.sum() == approx(len(lines))
    assert first_lines.expected_days.sum() == approx(lines.treated_days.sum())


def test_peak_share_model_beats_mean_baseline(spark, large_dir):
    result = predictions.peak_share_model(spark, large_dir).toPandas()
    train = result[result.role == "train"]
    test = result[result.role == "test"]
    assert result.predicted.between(0, 1).all()
    baseline_error = (test.actual - train.actual.mean()).abs().mean()
    assert (test.actual - test.predicted).abs().mean() < 0.6 * baseline_error


def test_peak_share_model_has_no_leakage_from_later_approvals(spark, odd_dir):
    plan = MarketPlan(Inputs(spark, odd_dir)).keep("entry_shares", "epi_proportions")

    def predict(later_share, **options):
        share = F.expr(f"if(year(change_date) < 2011, 1 / entry_order, {later_share}D)")
        sales_shares = plan.entry_shares.join(plan.entries, plan.entries.columns[:4])
        sales_shares = sales_shares.where("change_date = approval_date").withColumn(
            "sales_share", share
        )
        feature_dfs = (plan.entries, plan.entry_shares, plan.epi_proportions)
        return predict_peak_shares(*feature_dfs, sales_shares, **options).drop("actual")

    assert_df_equal(predict(0.1), predict(0.9))
    untrained = predict(0.1, first_test_approval=date(1990, 1, 1))
    assert set(values(untrained, "role", "predicted")) == {("test", None)}


@pytest.mark.parametrize("peaks", [[0.4], [0.4, 0.4], [0.2, 0.6]])
def test_peak_share_model_falls_back_to_mean_for_constant_features(spark, peaks):
    entries = make_df(
        spark, "analog_brand_name string, sales_share double", list(zip("ab", peaks))
    )
    entries = entries.selectExpr("*", *[f"'m' AS {name}" for name in MARKET_KEY])

    def make_feature_df(*columns):
        return entries.selectExpr(
            *ENTRY_KEY, "DATE '2000-01-01' AS change_date", *columns
        )

    result = predict_peak_shares(
        make_feature_df("DATE '2000-01-01' AS approval_date"),
        make_feature_df("1 AS entry_order", "1D AS market_share"),
        make_feature_df("double(NULL) AS epi_proportion"),
        entries,
    )
    assert values(result, "predicted") == [(approx(0.4),)] * len(peaks)


def test_classifier_beats_majority_class_baseline(spark, large_dir):
    result = predictions.tumor_classifier(spark, large_dir).toPandas()
    train = result[result.role == "train"]
    test = result[result.role == "test"]
    assert result.hvid.is_unique and result.confidence.between(0, 1).all()
    baseline_error = (test.label != train.label.mode()[0]).mean()
    assert (test.label != test.predicted_tumor).mean() < 0.25 * baseline_error


@pytest.mark.parametrize(
    "first_day, prediction", [("2020-01-01", "lung"), ("2022-01-01", None)]
)
def test_classifier_predicts_only_training_labels(spark, first_day, prediction):
    product_claims = make_df(
        spark,
        "hvid string, product string, date_service date",
        [
            ("p", "a", first_day),
            ("q", "b", "2023-01-01"),
            ("r", "c", first_day),
            (None, "a", None),
        ],
    )
    patients = make_df(
        spark, "hvid string, tumor string", [("p", "lung"), ("q", "skin")]
    )
    result = tumor_classifier.classify_patients(product_claims, patients)
    assert values(result, "hvid", "predicted_tumor") == [
        (hvid, prediction) for hvid in "pqr"
    ]


def test_risk_model_meets_auc_threshold_on_held_out_patients(spark, large_dir):
    result = predictions.next_line_risk(spark, large_dir).toPandas()
    assert (
        result.risk.between(0, 1).all()
        and (result.label.isna() == (result.role == "score")).all()
    )
    test = result[result.role == "test"]
    positives, negatives = (
        test.risk[test.label == label].to_numpy() for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() > 0.62


@pytest.mark.parametrize(
    "spread_day, tells", [("2020-01-01", True), ("2020-01-02", False)]
)
def test_risk_model_ignores_diagnoses_after_line_start(
    spark, warehouse, spread_day, tells
):
    # Write a table first, because that changes what the session can serialize to its tasks.
    warehouse.create("national_sales")
    lines = make_df(
        spark,
        """hvid string, tumor string, first_regimen string, lot int, line_start date,
           next_line_start date""",
        [
            ("p", "t", "a", 1, "2020-01-01", "2020-12-31"),
            ("q", "t", "a", 1, "2020-01-01", "2021-01-01"),
        ],
    )
    diagnoses = make_df(
        spark,
        "hvid string, date_service date, diagnosis_tumor string, short_description string",
        [
            ("p", spread_day, "t", "secondary growth"),
            ("p", None, "t", "secondary growth"),
        ],
    )
    negative, positive = values(
        next_line.score_next_line_risk(lines, diagnoses), "label", "risk"
    )
    assert (negative[0], positive[0]) == (0, 1)
    assert (positive[1] > negative[1]) == tells
    negatives_only = next_line.score_next_line_risk(
        lines.where("hvid = 'q'"), diagnoses
    )
    assert values(negatives_only, "risk") == [(0.0,)]
