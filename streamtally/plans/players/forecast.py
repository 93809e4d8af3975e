"""Next-day forecast of each team's event count."""

from __future__ import annotations

import logging
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.times import utc_day
from streamtally.plans.events import game_events
from streamtally.workspace import materialize

log = logging.getLogger(__name__)

FORECAST_DAY = date(2024, 11, 5)
# The forecast is an exponentially weighted mean of a team's daily counts (factor `decay` per day)
# minus `trim * sqrt(mean)`. Activity is bursty, so a typical day falls below the mean.
DECAYS = (0.0, 0.4, 0.65, 0.8, 0.9, 0.97)
TRIMS = (0.0, 0.5, 1.0, 2.0, 3.0)
BACKTEST_DAYS = 3


def build_forecast(
    events: DataFrame, day: date = FORECAST_DAY
) -> tuple[DataFrame, dict[str, float]]:
    """Forecast ``day`` from earlier days, and report the forecast and naive baseline errors.

    Decay and trim are chosen by a grid search, backtested on the most recent days before ``day``.
    """
    age = F.datediff(F.lit(day), utc_day("received_at")).alias("age")
    daily_counts = materialize(
        events.groupBy("team_name", age).agg(F.count("*").alias("events"))
    )
    actual = F.col("actual")

    param_grid = list(product(range(len(DECAYS)), TRIMS))
    backtests = _compute_weighted_means(daily_counts, list(range(1, BACKTEST_DAYS + 1)))
    errors = backtests.agg(
        *(F.sum(F.abs(_forecast(*p) - actual)) for p in param_grid)
    ).first()
    best_params = min(zip((round(error or 0.0, 3) for error in errors), param_grid))[1]

    forecasts = materialize(
        _compute_weighted_means(daily_counts, [0]).withColumn(
            "forecast_events", _forecast(*best_params)
        )
    )
    metrics = forecasts.agg(
        F.sum(F.abs(F.col("forecast_events") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("last_day_events") - actual)).alias("repeat_last_day_error"),
    ).first()
    log.info(
        "forecast for %s with decay %s and trim %s: %s",
        day,
        DECAYS[best_params[0]],
        best_params[1],
        metrics,
    )
    return (
        forecasts.select("team_name", "last_day_events", "forecast_events"),
        metrics.asDict(),
    )


def _compute_weighted_means(
    daily_counts: DataFrame, target_ages: list[int]
) -> DataFrame:
    """Return the actual count and the weighted means of earlier days, per team and target day."""
    lag_days = F.col("age") - F.col("target")
    event_count = F.col("events")

    def weighted_mean(decay: float) -> Column:
        weighted_sum = F.sum(
            F.when(lag_days > 0, event_count * F.pow(decay, lag_days - 1))
        )
        return weighted_sum * F.try_divide(
            F.lit(1 - decay), 1 - F.pow(decay, F.max(lag_days))
        )

    return (
        daily_counts.withColumn("target", F.explode(F.lit(target_ages)))
        .groupBy("team_name", "target")
        .agg(
            F.sum(F.when(lag_days == 0, event_count).otherwise(0)).alias("actual"),
            F.sum(F.when(lag_days == 1, event_count).otherwise(0)).alias(
                "last_day_events"
            ),
            F.max(lag_days).alias("known_days"),
            F.array(*map(weighted_mean, DECAYS)).alias("levels"),
        )
        .where(F.col("known_days") > 0)
    )


def _forecast(decay_index: int, trim: float) -> Column:
    weighted_mean = F.col("levels")[decay_index]
    return F.greatest(weighted_mean - trim * F.sqrt(weighted_mean), F.lit(0.0))


def team_activity_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return each team's forecast for ``day`` and its event count on the previous day."""
    return build_forecast(game_events(spark, data_dir), day)[0]
