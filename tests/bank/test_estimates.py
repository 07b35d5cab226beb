"""Test that approximate results stay within their error bounds and that models perform well on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from pyspark.sql.functions import col, floor, timestamp_seconds, when

from lakeload.bank import checks, monitoring, predictions, users
from lakeload.bank.tables import SOURCES
from lakeload.learning.volume_forecast import forecast_hourly_volume
from tests.brute_force import clean, find_connected_components
from tests.compare import assert_rows, records, run_sql, read_table_records
from tests.support import at


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_profile(spark, bank_dir):
    estimates = {
        row[:2]: row
        for row in checks.approx_distinct_profile(spark, bank_dir).collect()
    }
    for spec in SOURCES:
        rows = read_table_records(bank_dir, spec.table)
        for name in rows[0].keys() - {"tags"}:
            values = [row[name] for row in rows if row[name] is not None]
            estimate = estimates.pop((spec.table, name))
            assert estimate.non_null_rows == len(values)
            assert is_close(estimate.distinct_estimate, len(set(values)))
    assert not estimates


def test_approx_hot_keys(spark, bank_dir):
    counts = Counter(
        row["user_id"] for row in read_table_records(bank_dir, "activity_request")
    )
    del counts[None]
    total = counts.total()
    hot_keys = checks.approx_hot_keys(spark, bank_dir).collect()
    assert {user for user, count in counts.items() if count >= total / 100} <= {
        row.user_id for row in hot_keys
    }
    for row in hot_keys:
        assert row.total_rows == total
        assert counts[row.user_id] >= total / 200
        assert abs(row.rows_estimate - counts[row.user_id]) <= total / 200


def test_arrival_lag_quantiles(spark, bank_dir):
    lags = defaultdict(list)
    for row in read_table_records(bank_dir, "activity_request"):
        if row["request_date"] and row["received_at"]:
            lag = row["received_at"] - row["request_date"]
            lags[row["request_date"].date()].append(round(lag.total_seconds() * 1e6))
    for day, row_count, *estimates in monitoring.approx_arrival_lag(
        spark, bank_dir
    ).collect():
        sorted_lags = sorted(lags.pop(day))
        assert row_count == len(sorted_lags)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(sorted_lags, estimate) + 1,
                bisect_right(sorted_lags, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row_count) <= row_count / 1000 + 1
                for rank in ranks
            )
    assert not lags


def test_approx_window_users(spark, bank_dir):
    users_by_day = defaultdict(list)
    for row in read_table_records(bank_dir, "activity_request"):
        if row["request_date"] and row["user_id"] is not None:
            users_by_day[row["request_date"].date()].append(row["user_id"])
    result = monitoring.approx_window_users(spark, bank_dir).collect()
    assert sorted(row.run_date for row in result) == sorted(users_by_day)
    for run_date, row_count, *estimates in result:
        assert row_count == len(users_by_day[run_date])
        for lookback, estimate in zip((0, 1, 8), estimates, strict=True):
            active_users = {
                user
                for day, user_ids in users_by_day.items()
                if 0 <= (run_date - day).days <= lookback
                for user in user_ids
            }
            assert is_close(estimate, len(active_users))


def test_linked_user_groups(spark, bank_dir):
    edges = [
        (row["user_id"], clean(row[column]) and (column, clean(row[column])))
        for table, column in (
            ("device_info", "device_ref"),
            ("user_login_history", "phone"),
        )
        for row in read_table_records(bank_dir, table)
    ]
    assert_rows(
        users.linked_user_groups(spark, bank_dir), find_connected_components(edges)
    )


def test_pii_flag_suggestions_on_unseen_schemas(spark, bank_dir):
    labels = {
        (row["table_schema"], row["table_name"], row["ordinal"]): row["pii"]
        for row in read_table_records(bank_dir, "data_dictionary")
        if row["table_schema"] in ("merchant", "billing")
        or row["pii"] not in ("TRUE", "FALSE")
    }
    result = predictions.pii_flag_suggestions(spark, bank_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.suggested == (row.score >= 0.5) for row in result
    )
    confusion = Counter((labels[row[:3]], row.suggested) for row in result)
    assert (
        2
        * confusion["TRUE", True]
        / (
            2 * confusion["TRUE", True]
            + confusion["TRUE", False]
            + confusion["FALSE", True]
        )
        >= 0.85
    )


def test_volume_forecast_outperforms_mean_baseline(spark, data_root):
    bank_dir = str(data_root / "sf0.1")
    result = records(predictions.load_volume_forecast(spark, bank_dir))
    assert len(result) == 168
    statement = "SELECT count(*) FROM activity_request WHERE request_date < '2024-01-24 00:00:00Z'"
    _, [(train_count,)] = run_sql(bank_dir, statement)
    baseline_mae = fmean(
        abs(row["actual_rows"] - train_count / (23 * 24)) for row in result
    )
    assert (
        fmean(abs(row["actual_rows"] - row["forecast_rows"]) for row in result)
        <= 0.6 * baseline_mae
    )


def test_volume_forecast_ignores_outage_and_data_after_cutoff(spark):
    hour = col("id") % 24
    day = floor(col("id") / 24)
    counts_df = spark.range(28 * 24).select(
        timestamp_seconds(col("id") * 3600 + int(at(1).timestamp())).alias(
            "hour_start"
        ),
        when(day == 3, 0)
        .when(day >= 21, 10**6)
        .otherwise(hour * (day % 7))
        .alias("row_count"),
    )
    for row in records(forecast_hourly_volume(counts_df, at(22))):
        assert (
            abs(
                row["forecast_rows"]
                - row["hour_start"].hour * row["hour_start"].weekday()
            )
            < 1e-6
        )


def test_failure_scores_meet_auc_threshold_on_holdout(spark, data_root):
    result = predictions.payment_failure_scores(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert all(0 <= row.score <= 1 for row in result)
    success_scores = sorted(row.score for row in result if row.failed is False)
    doubled_ranks = [
        bisect_left(success_scores, row.score) + bisect_right(success_scores, row.score)
        for row in result
        if row.failed
    ]
    assert fmean(doubled_ranks) / (2 * len(success_scores)) >= 0.72


def test_scores_all_holdout_payments_despite_missing_values(spark, bank_dir):
    holdout = [
        row
        for row in read_table_records(bank_dir, "donation_payment")
        if (row["updated_date"] or at(1)) >= at(24)
    ]
    result = predictions.payment_failure_scores(spark, bank_dir).withColumn(
        "score", col("score").between(0, 1)
    )
    assert_rows(
        result,
        [
            (row["id"], {"FAILED": True, "SUCCESS": False}.get(row["status"]), True)
            for row in holdout
        ],
    )
