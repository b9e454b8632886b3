"""Monthly traffic forecasting per cell with exponential smoothing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmesh import workspace
from trailmesh.functions.spatial import double, grid_cell
from trailmesh.functions.temporal import is_before
from trailmesh.operators.paths import filter_valid_fixes

# Candidate decay factors: the weight of a month relative to the following month.
DECAYS = (1.0, 0.95, 0.85, 0.7, 0.5)
LEVEL_MONTHS = 6


def forecast_traffic(
    fixes: DataFrame,
    start: date = date(2010, 1, 1),
    months: int = 3,
    cell_size: float = 1000.0,
) -> DataFrame:
    """Forecast distinct trajectories per observed cell for `months` months, beginning with the month of `start`.

    Each forecast is the cell's smoothed share of total traffic, multiplied by the recent monthly average total.
    The decay factor is selected by backtesting on the last `months` months before `start`.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"can forecast 1 to 12 months, got {months}")
    age = F.expr(f"{start.year * 12 + start.month} - year(ts) * 12 - month(ts) AS age")
    history = (
        filter_valid_fixes(fixes)
        .where(is_before(start.replace(day=1)))
        .withColumns(grid_cell(cell_size))
    )
    traffic = workspace.checkpoint(
        history.groupBy("cx", "cy", age).agg(F.count_distinct("tid").alias("traffic"))
    )
    totals_by_age = dict(traffic.groupBy("age").sum("traffic").collect())

    holdout_mean = F.expr(f"sum(IF(age <= {months}, traffic, 0)) / {months}")
    errors = traffic.groupBy("cx", "cy").agg(
        *[
            F.pow(
                _smoothed_forecast(totals_by_age, decay, months) - holdout_mean, 2
            ).alias(f"error_{index}")
            for index, decay in enumerate(DECAYS)
        ]
    )
    total_errors = errors.drop("cx", "cy").groupBy().sum().first()
    _, decay = min(zip(total_errors, DECAYS), key=lambda trial: round(trial[0] or 0, 6))

    forecasts = traffic.groupBy("cx", "cy").agg(
        _smoothed_forecast(totals_by_age, decay, 0).alias("forecast")
    )
    forecast_months = [(start.month + offset - 1) % 12 + 1 for offset in range(months)]
    return forecasts.select(
        "cx", "cy", F.explode(F.lit(forecast_months)).alias("month"), "forecast"
    )


def _smoothed_forecast(
    totals_by_age: Mapping[int, int], decay: float, holdout_months: int
) -> Column:
    """Build the aggregate expression for a cell's forecast, excluding the latest `holdout_months` months."""
    train_totals = {
        age: total
        for age, total in sorted(totals_by_age.items())
        if age > holdout_months
    }
    if not train_totals:
        return F.lit(0.0)
    min_age = min(train_totals)
    recent_ages = range(min_age, min(min_age + LEVEL_MONTHS, max(train_totals) + 1))
    level = sum(train_totals.get(age, 0) for age in recent_ages) / len(recent_ages)
    weighted_total = sum(
        decay ** (age - min_age) * total for age, total in train_totals.items()
    )
    return F.expr(
        f"sum(IF(age >= {min_age}, pow({double(decay)}, age - {min_age}) * traffic, 0))"
    ) * (level / weighted_total)
