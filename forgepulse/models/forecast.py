"""Forecast each repository's event count for the coming week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    MIN_EVENTS,
    created_between,
    event_date,
    is_non_empty,
)
from forgepulse.models.linear import LinearModel, fit_median_regression
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.sources.outputs import RunOutput

# Number of weekly lags used for each forecast. Training uses all earlier weeks.
LAGS = 8

# Initial weights for training, and the fallback when there is no training data.
_INITIAL_MODEL = LinearModel(
    {"last": 0, "mean_4": 0, "mean": 0.2, "median_3": 0.2, "median": 0.6}
)


def _count_weekly_events(events: DataFrame, week: date) -> DataFrame:
    """Build a ``counts`` map per repository, keyed by the number of weeks before the target week.

    ``earliest`` is the offset of the oldest week with enough prior events to be forecast.
    """
    weeks_back = F.ceil(F.datediff(F.lit(week), event_date()) / 7).alias("back")
    running_total = F.sum("count").over(
        Window.partitionBy("repo_name").orderBy(F.desc("back"))
    )
    return (
        events.filter(
            is_non_empty("repo_name") & created_between(None, week + timedelta(weeks=1))
        )
        .groupBy("repo_name", weeks_back)
        .count()
        .withColumn("is_enough", running_total >= MIN_EVENTS)
        .groupBy("repo_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("back", "count"))).alias(
                "counts"
            ),
            F.max(F.when(F.col("is_enough"), F.col("back") - 1)).alias("earliest"),
        )
        .filter(F.col("earliest") >= 0)
    )


def _build_examples(weekly_counts: DataFrame, weeks_back: Column) -> DataFrame:
    """Build lag features and the ``actual_events`` label for each repository and selected week."""
    lags = F.col("past")

    def get_lagged_count(weeks: int) -> Column:
        return F.zeroifnull(F.try_element_at("counts", F.col("back") + weeks))

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def rolling_median(weeks: int) -> Column:
        sorted_counts = F.sort_array(F.slice(lags, 1, weeks))
        return (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2

    return (
        weekly_counts.withColumn("back", weeks_back)
        .withColumn("past", F.array(*map(get_lagged_count, range(1, LAGS + 1))))
        .select(
            "repo_name",
            "back",
            get_lagged_count(0).alias("actual_events"),
            lags[0].alias("last"),
            (array_sum(F.slice(lags, 1, 4)) / 4).alias("mean_4"),
            (array_sum(F.slice(lags, 1, LAGS)) / LAGS).alias("mean"),
            rolling_median(3).alias("median_3"),
            rolling_median(LAGS).alias("median"),
        )
    )


def backtest(events: DataFrame, week: date, output: RunOutput) -> DataFrame:
    """Forecast the seven days starting at ``week`` from earlier weeks and compare with actuals.

    The model uses median regression for robustness to outliers such as a spike in stars. Saves the
    model, the forecasts and their mean absolute error, with previous-week and zero baselines.
    """
    spark = events.sparkSession
    with scratch_scope(spark):
        weekly_counts = materialize(_count_weekly_events(events, week))
        week_offsets = F.explode(F.sequence(F.lit(0), "earliest"))
        training_set = materialize(
            _build_examples(weekly_counts, week_offsets).filter(F.col("back") > 0)
        )
        model = fit_median_regression(training_set, _INITIAL_MODEL, "actual_events")
        predictions = _build_examples(weekly_counts, F.lit(0)).select(
            "repo_name",
            F.col("last").alias("previous_events"),
            "actual_events",
            F.greatest(model.predict(), F.lit(0.0)).alias("forecast_events"),
        )
        forecasts = output.write("forecasts", predictions)
    model.save(spark, output.path("forecast_model.json"))

    def mean_absolute_error(forecast: Column) -> Column:
        return F.avg(F.abs(F.col("actual_events") - forecast))

    metrics = forecasts.agg(
        F.count("*").alias("repositories"),
        mean_absolute_error(F.col("forecast_events")).alias("model_error"),
        mean_absolute_error(F.col("previous_events")).alias("previous_week_error"),
        mean_absolute_error(F.lit(0)).alias("zero_error"),
    )
    output.report("forecast_quality", metrics.first().asDict())
    return forecasts
