"""Monthly question volume forecasts per tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    make_date,
    struct,
    when,
)

from askmart.functions.dates import month_number, utc_date
from askmart.reports.tags import monthly_counts

# Monthly decay factors for exponential smoothing. Tag shares change more slowly than total volume.
SHARE_DECAY = 0.8
VOLUME_DECAY = 0.7


def tag_volume_forecast(
    questions: DataFrame, tag_rows: DataFrame, horizon: int = 3, backtest: bool = True
) -> DataFrame:
    """Return each known tag's ``forecast`` and ``actual`` question count for ``horizon`` months.

    A forecast is the tag's exponentially smoothed share of all questions times the smoothed total
    volume. With ``backtest``, the last ``horizon`` months are held out and forecast. Otherwise the
    forecast starts after the last month in the data.
    """
    month_no = month_number(utc_date("creation_date")).alias("month_no")
    volumes = dict(questions.groupBy(month_no).count().collect())
    forecast_start = max(volumes, default=0) + 1 - (horizon if backtest else 0)
    # Total volume per calendar month before the forecast starts, most recent first.
    history = [
        volumes.get(month, 0)
        for month in reversed(range(min(volumes, default=0), forecast_start))
    ]
    total_weight = _exponentially_weighted_sum([1] * len(history), VOLUME_DECAY)
    smoothed_volume = _exponentially_weighted_sum(history, VOLUME_DECAY) / (
        total_weight or 1
    )
    scale_factor = smoothed_volume / (
        _exponentially_weighted_sum(history, SHARE_DECAY) or 1
    )

    n_questions = col("n_questions")
    month_offset = month_number("month_start") - forecast_start

    def build_monthly_actual(step: int) -> Column:
        year, month = divmod(forecast_start + step, 12)
        return struct(
            make_date(lit(year), lit(month + 1), lit(1)).alias("month_start"),
            F.sum(when(month_offset == step, n_questions).otherwise(0)).alias("actual"),
        )

    weighted_count = F.sum(
        when(month_offset < 0, n_questions * F.pow(SHARE_DECAY, -month_offset - 1))
    )
    return (
        monthly_counts(questions, tag_rows)
        .groupBy("tag")
        .agg(
            array(*map(build_monthly_actual, range(horizon))).alias("outcomes"),
            (weighted_count * scale_factor).alias("forecast"),
        )
        .where(isnotnull("forecast"))
        .select("tag", inline("outcomes"), "forecast")
    )


def _exponentially_weighted_sum(values_latest_first: list[int], decay: float) -> float:
    return sum(value * decay**lag for lag, value in enumerate(values_latest_first))
