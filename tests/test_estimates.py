"""Test sketches against exact results, models on held-out data, and PageRank against NumPy."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.analytics.links import compute_pingback_pagerank
from tarnflow.analytics.views import aggregate_daily_views
from tarnflow.models import categories, emissions, forecast, rhythms
from tarnflow.operators import graphs
from tarnflow.operators.columns import union_all
from tarnflow.plans.vehicles import get_latest_records
from tarnflow.quality.volume import detect_volume_anomalies
from tarnflow.queries import estimates, sql_parts
from tarnflow.queries.inputs import table as read_table
from tarnflow.queries.inputs import tables
from tarnflow.session import create_local_dataframe
from tests.support import assert_same_rows, rows, run_sql, sample_dir, write_tables


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def fetch_exact_rows(sql, data_dir):
    return run_sql(sql, data_dir).fetchall()


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def test_approx_distinct_uri_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT year(date) AS y, month(date) AS m, count(*), count(DISTINCT uri)
             FROM statistics_pages WHERE uri IS NOT NULL AND date IS NOT NULL
             GROUP BY ROLLUP (y, m)"""
    expected = {row[:2]: row[2:] for row in fetch_exact_rows(sql, data_dir)}
    result = estimates.approx_distinct_pages(spark, data_dir)
    for year, month, row_count, estimate in result.collect():
        expected_count, distinct_count = expected.pop((year, month))
        assert row_count == expected_count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
    assert not expected


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT type, list(count ORDER BY count) FROM statistics_pages
             WHERE count IS NOT NULL GROUP BY type"""
    groups = dict(fetch_exact_rows(sql, data_dir))
    result = estimates.approx_count_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in result} == {
        (page_type, p) for page_type in groups for p in (1, 50, 90, 99)
    }
    for page_type, percentile, row_count, estimate in result:
        ranks = np.flatnonzero(np.array(groups[page_type]) == estimate) + 1
        assert row_count == len(groups[page_type])
        assert (
            np.abs(ranks - percentile * row_count / 100).min() <= 0.005 * row_count + 1
        )


def test_all_frequent_paths_are_found_with_counts_within_tolerance(spark, data_dir):
    uris = fetch_exact_rows(
        "SELECT uri FROM statistics_pages WHERE uri IS NOT NULL", data_dir
    )
    exact_counts = Counter(uri.split("?")[0] for (uri,) in uris)
    total = len(uris)
    approx_counts = dict(estimates.approx_frequent_paths(spark, data_dir).collect())
    assert {
        path for path, count in exact_counts.items() if count >= 0.005 * total
    } <= approx_counts.keys()
    for path, estimate in approx_counts.items():
        assert (
            exact_counts[path] >= 0.004 * total
            and abs(estimate - exact_counts[path]) <= 0.001 * total
        )


def test_approx_key_checks_are_within_tolerance(spark, data_dir):
    sql = """SELECT date_trunc('month', date)::DATE, count(*), count(DISTINCT page_id),
                    count(*) FILTER (id IN (SELECT id FROM posts)) / count(*)
             FROM statistics_pages GROUP BY 1"""
    expected = {month: rest for month, *rest in fetch_exact_rows(sql, data_dir)}
    for row in estimates.approx_key_checks(spark, data_dir).collect():
        row_count, distinct_keys, linked_share = expected.pop(row.month)
        assert row.distinct_keys <= row.row_count == row_count
        assert abs(row.distinct_keys - distinct_keys) <= max(2, 0.03 * distinct_keys)
        assert row.linked_share == pytest.approx(linked_share)
    assert not expected


def test_volume_anomalies_flag_drops_and_spikes_but_not_normal_days(spark):
    days = sorted(estimates.dq_volume_anomalies(spark, sample_dir("sf0.1")).collect())
    counts = {row.day: row.row_count for row in days}
    anomaly_flags = defaultdict(list)
    assert {row[2:] for row in days[:56]} == {(None, None, False)}
    for row in days[56:]:
        assert row.anomaly == (not row.lower_bound <= row.row_count <= row.upper_bound)
        baseline = median(
            counts.get(row.day - timedelta(weeks=lag), 0) for lag in range(1, 9)
        )
        if baseline >= 30 and not baseline / 4 <= row.row_count <= 3 * baseline:
            anomaly_flags["extreme"].append(row.anomaly)
        if baseline >= 30 and abs(row.row_count - baseline) <= 0.1 * baseline:
            anomaly_flags["normal"].append(row.anomaly)
    assert (set(anomaly_flags["extreme"]), set(anomaly_flags["normal"])) == (
        {True},
        {False},
    )


def test_volume_bounds_use_only_prior_days(spark):
    def evaluate_target_day(trailing_counts):
        daily_counts = [40] * 70 + trailing_counts
        timestamps = [
            (datetime(2025, 1, 1) + timedelta(n),)
            for n, k in enumerate(daily_counts)
            for _ in range(k)
        ]
        result = detect_volume_anomalies(
            create_local_dataframe(spark, [*timestamps, (None,)], "at timestamp_ntz"),
            "at",
        )
        return result.where(F.col("day") == date(2025, 1, 1) + timedelta(70)).first()

    normal_day = evaluate_target_day([40])
    spike_day = evaluate_target_day([500, 1, 900])
    assert normal_day[2:4] == spike_day[2:4] and (
        normal_day.anomaly,
        spike_day.anomaly,
    ) == (False, True)


def test_emissions_model_beats_mean_baseline_on_held_out_vehicles(spark):
    result = estimates.co2_estimate(spark, sample_dir("sf0.01")).toPandas()
    train, test = (result[result.split == name] for name in ("train", "test"))
    baseline = rmse(test.co2_emissions, train.co2_emissions.mean())
    assert rmse(test.co2_emissions, test.predicted_co2) <= 0.5 * baseline


def test_emissions_model_fits_each_fuel_type_and_handles_missing_values(spark):
    def make_vehicle(index):
        fuel, co2_per_litre = (("PETROL", 50), ("DIESEL", 30), ("ELECTRICITY", 0))[
            index % 3
        ]
        litres, year = 1 + index % 4, 2000 + index % 7
        return (
            f"R{index}",
            index,
            "X",
            fuel,
            1000 * litres,
            year,
            co2_per_litre * litres,
        )

    edge_cases = [
        ("new", 1001, "Y", "STEAM", 9000, 1900, None),
        ("blank", 1002, *[None] * 5),
    ]
    schema = (
        "registration string, response_id bigint, make string, fuel_type string, "
        "engine_capacity bigint, year_of_manufacture bigint, co2_emissions bigint"
    )
    records = create_local_dataframe(
        spark, [*map(make_vehicle, range(900)), *edge_cases], schema
    )
    result = emissions.estimate_emissions(records).toPandas()
    test = result[result.split == "test"]
    assert len(test) == 180 and rmse(test.co2_emissions, test.predicted_co2) < 2
    assert result[result.split == "missing"].predicted_co2.between(
        0, 1000
    ).tolist() == [True, True]


def test_emissions_test_labels_do_not_leak_into_predictions(spark, odd_dir):
    data_dirs = odd_dir, sample_dir("sf0.001")
    records = get_latest_records(
        union_all(read_table(spark, path, "vehicle_responses") for path in data_dirs)
    )
    perturbed_labels = F.expr("co2_emissions + IF(response_id % 5 = 0, 999, 0)")
    original_df, perturbed_df = (
        emissions.estimate_emissions(df).drop("co2_emissions")
        for df in (records, records.withColumn("co2_emissions", perturbed_labels))
    )
    assert_same_rows(original_df.collect(), perturbed_df.collect())
    assert {row.split for row in original_df.collect()} == {"train", "test", "missing"}
    assert all(0 <= row.predicted_co2 < np.inf for row in original_df.collect())


def test_forecast_beats_naive_four_week_baseline(spark):
    result = estimates.views_forecast(spark, sample_dir("sf0.01")).toPandas()
    log_views = np.log1p(result.clip(lower=0))
    baseline = rmse(log_views.actual_views, log_views.previous_views)
    assert rmse(log_views.actual_views, log_views.predicted_views) <= 0.95 * baseline


@pytest.mark.parametrize(
    "cutoff", [date(2025, 3, 20), date(1970, 1, 5)], ids=["learned", "no_history"]
)
def test_forecast_totals_are_exact_and_future_views_do_not_leak(spark, odd_dir, cutoff):
    daily_views = aggregate_daily_views(
        *tables(spark, odd_dir, "posts", "statistics_pages")
    )
    full_data_forecast = forecast.forecast_views(daily_views, cutoff)
    history_only_forecast = forecast.forecast_views(
        daily_views.where(F.col("day") < cutoff), cutoff
    )
    sql = f"""WITH {sql_parts.VIEW_ROWS}, days AS (SELECT *, day - DATE '{cutoff}' AS n FROM daily)
              SELECT post_id, sum(if(n BETWEEN -28 AND -1, views, 0)),
                     sum(if(n BETWEEN 0 AND 27, views, 0))
              FROM days GROUP BY post_id HAVING min(n) < 0"""
    assert_same_rows(
        full_data_forecast.drop("predicted_views").collect(),
        fetch_exact_rows(sql, odd_dir),
    )
    predicted = dict(full_data_forecast.select("post_id", "predicted_views").collect())
    assert dict(
        history_only_forecast.select("post_id", "predicted_views").collect()
    ) == pytest.approx(predicted)
    assert predicted and all(0 <= views < np.inf for views in predicted.values())


def test_category_model_beats_majority_class_baseline_on_held_out_posts(spark):
    result = estimates.category_suggestion(spark, sample_dir("sf0.01")).toPandas()
    train, test = (result[result.split == name] for name in ("train", "test"))
    baseline = (test.label == train.label.mode()[0]).mean()
    assert (test.label == test.predicted).mean() >= baseline + 0.25
    assert set(result.predicted) <= set(train.label)


def test_category_model_is_fitted_on_training_titles_only(table):
    titles = {
        1: "Apple pie",
        2: "apple tart",
        3: "SPARK jobs",
        5: "spark",
        6: None,
        7: "APPLE",
    }
    assignments = [(1, 10), (1, 10), (2, 10), (3, 20), (5, 30), (7, 10), (7, 20)]
    posts = (
        {"id": n, "post_title": title, "post_type": "post"}
        for n, title in titles.items()
    )
    root_categories = (
        {"term_taxonomy_id": n, "taxonomy": "category", "parent": 0}
        for n in (10, 20, 30)
    )
    relationships = (
        {"object_id": post_id, "term_taxonomy_id": category_id}
        for post_id, category_id in assignments
    )
    result = categories.predict_categories(
        table("posts", *posts),
        table("term_taxonomy", *root_categories),
        table("term_relationship", *relationships),
    )
    assert rows(result) == [
        (1, "train", 10, 10),
        (2, "train", 10, 10),
        (3, "train", 20, 20),
        (5, "test", 30, 20),
        (6, "unlabelled", None, 10),
        (7, "unlabelled", None, 10),
    ]


def test_weekday_shares_are_exact(spark, odd_dir):
    sql = f"WITH {sql_parts.VIEW_ROWS} SELECT post_id, day, count FROM view_rows WHERE count > 0"
    days = defaultdict(set)
    totals = defaultdict(lambda: [0] * 7)
    for post_id, day, views in fetch_exact_rows(sql, odd_dir):
        days[post_id].add(day)
        totals[post_id][day.weekday()] += views
    expected = {
        p: [n / sum(t) for n in t] for p, t in totals.items() if len(days[p]) >= 14
    }
    shares = rhythms.compute_weekday_shares(
        *tables(spark, odd_dir, "posts", "statistics_pages")
    )
    assert expected and dict(shares.collect()) == expected


def test_clustering_separates_synthetic_weekday_profiles(table):
    monday = datetime(2025, 1, 6)
    peak_weekdays = (5, 2, 0)
    views = [
        {"page_id": 100 * post_id + day, "id": post_id, "date": monday + timedelta(day)}
        | {
            "count": (
                20 + post_id
                if day % 7 == peak_weekdays[post_id % 3]
                else 1 + post_id % 3
            )
        }
        for post_id in range(13)
        for day in range(14 if post_id < 12 else 13)
    ]
    ignored_rows = [
        views[0],
        {"page_id": -1, "id": 0, "date": monday, "count": -500},
        {"page_id": -2},
    ]
    posts = table(
        "posts", *({"id": post_id, "post_type": "post"} for post_id in range(13))
    )
    shares = rhythms.compute_weekday_shares(
        posts, table("statistics_pages", *views, *ignored_rows)
    )
    clusters = rhythms.cluster_weekday_profiles(shares).select("post_id", "cluster")
    assert dict(clusters.collect()) == {post_id: post_id % 3 for post_id in range(12)}
    assert (
        rhythms.cluster_weekday_profiles(shares.where("post_id = 0")).first().cluster
        == 0
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(rhythms, "MAX_STEPS", 1)
    shares = spark.range(50).selectExpr(
        "id AS post_id", "array(id / 50, 1 - id / 50) AS shares"
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        rhythms.cluster_weekday_profiles(shares)


def test_weekday_clusters_converge_with_low_inertia(spark):
    result = estimates.weekly_rhythm_clusters(spark, sample_dir("sf0.01")).toPandas()
    points = np.stack(result.shares)
    labels = result.cluster.to_numpy()
    assert set(labels) == {0, 1, 2}
    centroids = np.stack([points[labels == label].mean(axis=0) for label in range(3)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * total_sum_of_squares


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_pages,
        estimates.approx_frequent_paths,
        estimates.co2_estimate,
        estimates.views_forecast,
        estimates.category_suggestion,
        estimates.weekly_rhythm_clusters,
    ],
)
def test_estimates_return_no_rows_for_empty_input(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def assert_is_pagerank(spark, data_dir):
    sql = f"""WITH {sql_parts.BLOG_POSTS}
              SELECT post_id, guid, pinged FROM blog_posts
              WHERE post_status = 'publish' ORDER BY 1"""
    nodes = fetch_exact_rows(sql, data_dir)
    pinged = [set((text or "").split("\n")) - {""} for _, _, text in nodes]
    adjacency = np.array(
        [[guid in targets for _, guid, _ in nodes] for targets in pinged]
    )
    np.fill_diagonal(adjacency, False)
    num_nodes = len(nodes)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    result = (
        compute_pingback_pagerank(*tables(spark, data_dir, "posts"))
        .toPandas()
        .sort_values("post_id")
    )
    assert list(result.post_id) == [post_id for post_id, _, _ in nodes]
    assert list(result.in_links) == list(adjacency.sum(axis=0))
    assert list(result.out_links) == list(adjacency.sum(axis=1))
    assert list(result.score) == pytest.approx(scores, rel=1e-3)
    assert result.score.sum() == pytest.approx(1)


def test_pingback_rank_solves_the_pagerank_equations(spark):
    assert_is_pagerank(spark, sample_dir("sf0.01"))


def test_pingback_rank_handles_duplicate_guids_without_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(graphs, "fits_broadcast", lambda df: False)
    assert_is_pagerank(spark, odd_dir)
