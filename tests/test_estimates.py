"""Compare sketch estimates with exact results and evaluate models on held-out incidents."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest

from opslake import reports
from opslake.plans import distributions
from opslake.schema import INCIDENTS, SEVERITIES
from tests.small_carrier import NOON, at, incident
from tests.support import to_multiset

APRIL = datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def sample_incidents(spark, sample) -> list:
    return reports.conform_incidents(spark, sample).collect()


def resolution_hours(row) -> float | None:
    if row.opened_at and row.resolved_at and row.resolved_at >= row.opened_at:
        return (row.resolved_at - row.opened_at).total_seconds() / 3600
    return None


def filter_new_incidents(incidents: list) -> list:
    rows_with_id = [row for row in incidents if row.incident_id is not None]
    return [row for row in rows_with_id if row.opened_at and row.opened_at >= APRIL]


def test_percentiles_of_small_groups_are_exact(cluster, odd):
    groups = defaultdict(list)
    for row in reports.conform_incidents(cluster, odd).collect():
        if resolution_hours(row) is not None:
            groups[row.market, row.severity].append(resolution_hours(row))
    expected = []
    for group, hours in groups.items():
        ranks = [math.ceil(quantile * len(hours)) for quantile in (0.5, 0.9, 0.99)]
        expected.append(
            (*group, len(hours), *(sorted(hours)[rank - 1] for rank in ranks))
        )
    assert to_multiset(
        reports.resolution_time_percentiles(cluster, odd)
    ) == to_multiset(expected)


def test_distinct_account_counts_of_small_groups_are_exact(cluster, odd):
    groups = defaultdict(list)
    for row in reports.conform_incidents(cluster, odd).collect():
        if row.customer_account_id is not None and row.opened_at:
            week_start = row.opened_at.date() - timedelta(days=row.opened_at.weekday())
            levels = [
                ("market_week", row.market, week_start),
                ("market", row.market, None),
            ]
            for group in [*levels, ("all", None, None)]:
                groups[group].append(row.customer_account_id)
    expected = [
        (*group, len(account_ids), len(set(account_ids)))
        for group, account_ids in groups.items()
    ]
    assert to_multiset(reports.affected_accounts_estimate(cluster, odd)) == to_multiset(
        expected
    )


def test_sketch_estimates_for_large_group_are_within_tolerance(spark):
    incidents_df = spark.range(400_000).selectExpr(
        "'M' AS market",
        "'P1' AS severity",
        "concat('ACC-', id % 100003) AS customer_account_id",
        "TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(id % 28) AS opened_at",
        "opened_at + make_dt_interval(0, id) AS resolved_at",
    )
    (percentiles,) = distributions.resolution_time_percentiles(incidents_df).collect()
    assert percentiles[3:] == pytest.approx((200_000, 360_000, 396_000), abs=400)
    overall = (
        distributions.estimate_affected_accounts(incidents_df)
        .filter("level = 'all'")
        .first()
    )
    assert overall.incident_count == 400_000
    assert overall.accounts_estimate == pytest.approx(100_003, rel=0.02)


def test_severity_model_beats_majority_baseline_and_is_calibrated(
    spark, sample, sample_incidents
):
    predictions = {
        row[0]: row for row in reports.predict_severity(spark, sample).collect()
    }
    assert predictions.keys() == {
        row.incident_id for row in filter_new_incidents(sample_incidents)
    }
    labeled = [row for row in sample_incidents if row.severity in SEVERITIES]
    train_counts = Counter(
        row.severity for row in labeled if row.opened_at and row.opened_at < APRIL
    )
    majority_class = train_counts.most_common(1)[0][0]
    holdout = filter_new_incidents(labeled)
    accuracy = mean(
        predictions[row.incident_id].predicted_severity == row.severity
        for row in holdout
    )
    assert accuracy >= mean(row.severity == majority_class for row in holdout) + 0.25
    assert mean(row.confidence for row in predictions.values()) == pytest.approx(
        accuracy, abs=0.1
    )


def test_resolution_time_model_beats_median_baseline(spark, sample, sample_incidents):
    predictions = dict(reports.predict_resolution_hours(spark, sample).collect())
    assert predictions.keys() == {
        row.incident_id for row in filter_new_incidents(sample_incidents)
    }
    resolved = [row for row in sample_incidents if resolution_hours(row) is not None]
    train_median = median(
        resolution_hours(row) for row in resolved if row.resolved_at < APRIL
    )
    mae = mean(
        abs(predictions[row.incident_id] - resolution_hours(row))
        for row in filter_new_incidents(resolved)
    )
    assert mae <= 0.7 * mean(
        abs(train_median - resolution_hours(row))
        for row in filter_new_incidents(resolved)
    )


@pytest.mark.parametrize("history", [[], ["P1"], ["P3", "P3"], ["P2", "P4", "p9"]])
def test_predictions_handle_sparse_history_and_null_features(spark, deliver, history):
    train_rows = [
        incident(
            f"old{n}",
            severity=code,
            opened_at=at("05-01"),
            resolved_at=at(f"05-0{n + 2}"),
        )
        for n, code in enumerate(history)
    ]
    new_rows = [
        incident("blank", None, None, None, title=None, service_type=None),
        incident("usual"),
    ]
    source = deliver({INCIDENTS.log: train_rows + new_rows})
    severities = reports.predict_severity(spark, source, as_of=NOON).collect()
    hours = reports.predict_resolution_hours(spark, source, as_of=NOON).collect()
    assert len(severities) == len(hours) == 2
    assert all(row.predicted_severity in (history or SEVERITIES) for row in severities)
    assert all(0 < row.confidence <= 1 for row in severities)
    assert all(0 <= row.predicted_hours < 73 for row in hours)


def test_forecast_beats_market_mean_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    opened_df = reports.conform_incidents(spark, source).selectExpr(
        "market", "date(opened_at)"
    )
    daily_counts = Counter(map(tuple, opened_df.dropna().collect()))
    market_means = Counter()
    for (market, day), count in daily_counts.items():
        if date(2025, 1, 1) <= day < date(2025, 4, 10):
            market_means[market] += count / 99

    rows = reports.forecast_daily_incidents(spark, source).collect()
    assert len(rows) == 14 * len(market_means)
    assert all(row.actual_count == daily_counts[row.market, row.day] for row in rows)
    assert all(0 <= row.forecast_count < math.inf for row in rows)
    total_abs_error = sum(abs(row.forecast_count - row.actual_count) for row in rows)
    assert total_abs_error <= 0.6 * sum(
        abs(market_means[row.market] - row.actual_count) for row in rows
    )


def test_forecast_is_robust_to_outliers_and_does_not_leak_future_data(spark, deliver):
    def append_and_forecast(days_ago: list[int]) -> list:
        rows = [
            incident(f"{d}/{n}", opened_at=NOON - timedelta(d))
            for n, d in enumerate(days_ago)
        ]
        forecast_df = reports.forecast_daily_incidents(
            spark, deliver({INCIDENTS.log: rows}), as_of=NOON
        )
        return [row.forecast_count for row in forecast_df.orderBy("day").collect()]

    forecast_with_spike = append_and_forecast([*range(15, 114)] * 10 + [16] * 100)
    assert forecast_with_spike == pytest.approx([10] * 14, abs=2.5)
    assert append_and_forecast([3] * 200) == pytest.approx(forecast_with_spike)


def test_themes_match_fault_types_in_titles(spark, sample, sample_incidents):
    rows = reports.incident_themes(spark, sample).collect()
    assert len(rows) == len(sample_incidents)
    theme_sizes = Counter(row.theme_id for row in rows)
    assert all(row.theme_incidents == theme_sizes[row.theme_id] for row in rows)

    pair_counts = Counter(
        (row.theme_id, row.title.split("—")[0].strip()) for row in rows if row.title
    )
    for axis in (0, 1):
        max_counts = Counter()
        for pair, count in pair_counts.items():
            max_counts[pair[axis]] = max(max_counts[pair[axis]], count)
        assert max_counts.total() / pair_counts.total() > 0.9


def test_rare_fault_gets_its_own_theme_and_keywords(spark, deliver, sample_incidents):
    texts = [(row["title"], row["description"]) for row in sample_incidents] * 5
    texts += [
        (
            f"Transformer fire — {(title or '').partition('—')[2]}",
            "Found on a routine sweep.",
        )
        for title, _ in texts[:90]
    ]
    rows = [
        incident(str(n), title=title, description=description)
        for n, (title, description) in enumerate(texts)
    ]
    themes_df = reports.incident_themes(spark, deliver({INCIDENTS.log: rows}))
    fires_df = themes_df.filter("title LIKE 'Transformer fire%'")[
        "theme_words", "theme_incidents"
    ]
    ((keywords, size),) = fires_df.distinct().collect()
    assert keywords.startswith("fire, transformer") and size == 90 < 0.005 * len(rows)


def test_themes_have_distinctive_keywords_and_separate_incidents_without_terms(
    spark, deliver
):
    titles = ["Fiber cut"] * 3 + ["MODEM réboot 7"] * 2 + [None, "", "42", "unheard"]
    source = deliver(
        {INCIDENTS.log: [incident(str(n), title=t) for n, t in enumerate(titles)]}
    )
    themes_df = reports.incident_themes(spark, source)[
        "theme_id", "theme_words", "theme_incidents"
    ]
    assert to_multiset(themes_df.distinct()) == to_multiset(
        [(1, "cut, fiber", 3), (2, "modem, réboot", 2), (0, "", 4)]
    )


@pytest.mark.parametrize(
    ("titles", "themes"), [(["Cut", "Cut", None], 2), (["Cut", "Cut"], 1)]
)
def test_themes_handle_near_identical_incidents(spark, deliver, titles, themes):
    source = deliver(
        {INCIDENTS.log: [incident(str(n), title=t) for n, t in enumerate(titles)]}
    )
    assert (
        reports.incident_themes(spark, source).select("theme_id").distinct().count()
        == themes
    )
