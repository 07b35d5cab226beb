"""Machine learning jobs for the bank's tables. Each trains on one split and is evaluated on a holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    lit,
    log2,
    sequence,
    transform,
    when,
)

from lakeload.bank.tables import FIRST_DAY, LAST_DAY, PAYMENTS, REQUESTS, open_tables
from lakeload.functions.clock import DAY, timestamp_literal, midnight, utc_hour_of_day
from lakeload.learning import classifier
from lakeload.learning.pii_flags import suggest_flags
from lakeload.learning.volume_forecast import forecast_hourly_volume
from lakeload.plans.columns import TABLE_JOIN_KEYS
from lakeload.plans.schedule import TimeRange
from lakeload.quality.volumes import count_rows_by_hour
from lakeload.session import new_working_path

TRAINING_CUTOFF = midnight(date(2024, 1, 24))


def pii_flag_suggestions(
    spark: SparkSession,
    data_dir: str,
    new_schemas: Sequence[str] = ("merchant", "billing"),
) -> DataFrame:
    """Predict the PII probability of each column in ``new_schemas`` and any other column with an ambiguous flag."""
    dictionary_df = open_tables(spark, data_dir)["data_dictionary"]
    suggestions_df = suggest_flags(
        dictionary_df, col("table_schema").isin(list(new_schemas))
    )
    return suggestions_df.select(
        *TABLE_JOIN_KEYS, "ordinal", "column_name", "score", "suggested"
    )


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly request volume for the month's last week from earlier weeks; return forecasts and actuals."""
    requests_df = open_tables(spark, data_dir)[REQUESTS.table]
    hourly_counts_df = count_rows_by_hour(
        requests_df,
        "request_date",
        TimeRange(midnight(FIRST_DAY), midnight(LAST_DAY + DAY)),
    )
    return forecast_hourly_volume(hourly_counts_df, TRAINING_CUTOFF).withColumnRenamed(
        "row_count", "actual_rows"
    )


def _build_payment_features() -> Column:
    """Build features known before a payment attempt: agency, method, time of day and cumulative log2 amount buckets."""
    hour = utc_hour_of_day(col("updated_date"))
    categorical_features = array(
        format_string("agency:%s", "agency_code"),
        format_string("method:%s", "pay_method"),
        format_string("hour:%d", hour),
        format_string("watch:%d", floor(hour / 4)),
    )
    amount_buckets = sequence(lit(0), log2(F.abs("amount") + 1).cast("int"))
    amount_features = transform(
        amount_buckets, lambda bucket: format_string("size:%d", bucket)
    )
    return concat(
        categorical_features, coalesce(amount_features, array(lit("size:unknown")))
    )


def payment_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure classifier on payments with a final status, save it, and score the month's last week."""
    label = when(col("status").isin("FAILED", "SUCCESS"), col("status") == "FAILED")
    payments_df = open_tables(spark, data_dir)[PAYMENTS.table].withColumn(
        "failed", label
    )
    is_training = col("updated_date") < timestamp_literal(TRAINING_CUTOFF)

    model_path = new_working_path(spark, "payment-failure-model")
    model = classifier.train(
        payments_df.where(is_training),
        _build_payment_features(),
        col("failed"),
        penalty=1e-3,
        iterations=20,
    )
    model.save(model_path)
    scored_df = classifier.score(
        PipelineModel.load(model_path),
        payments_df.where(~is_training),
        _build_payment_features(),
    )
    return scored_df.select("id", "failed", "score")
