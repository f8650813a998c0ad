"""Demand forecasts per material, chosen by how well they would have done before.

Order quantities are summed per material and period of equal length, counted backwards from the
day of the forecast. Each candidate predicts the next period as a multiple of the mean of the last
few: less than one suits materials ordered now and then, for which a mean is too high in most
periods, more than one suits growing demand. Every material uses the candidate with the least total error over all materials of
its level of demand in the last periods known, so nothing after the day of the forecast is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
#: Periods behind a mean, and multiples of it: the candidates are all pairs.
SPANS = (1, 2, 3, 6)
FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.1, 1.25, 1.4, 1.6)
#: Periods that the candidates are judged on.
TRIALS = 3
#: Periods behind the first forecast that is judged, and that one's own.
PERIODS = 1 + TRIALS + max(SPANS)


def demand_by_period(lines: DataFrame, before: date) -> DataFrame:
    """Per material ordered before a day: its demand in each period up to then, the latest first.

    ``lines`` has ``material_id``, ``created`` and ``base_quantity``. Columns are ``p0``, ``p1``, ...
    """
    age = F.datediff(F.lit(before), "created")  # 1 on the day before
    past = lines.where(age > 0).withColumn("period", F.floor((age - 1) / PERIOD_DAYS))
    sums = [F.coalesce(F.sum(F.when(F.col("period") == i, F.col("base_quantity"))), F.lit(0.0)).alias(f"p{i}") for i in range(PERIODS)]
    return past.groupBy("material_id").agg(*sums)


def _prediction(first: int, span: int, factor: float) -> Column:
    """A candidate's forecast for the period before ``p<first>``."""
    total = sum((F.col(f"p{i}") for i in range(first, first + span)), F.lit(0.0))
    return F.greatest(total / span * factor, F.lit(0.0))


def _level(first: int) -> Column:
    """Number of periods with demand among the last six: rare, occasional and steady materials differ."""
    return sum(((F.col(f"p{i}") > 0).cast("int") for i in range(first, first + 6)), F.lit(0))


def best_candidates(history: DataFrame, shift: int) -> dict[int, tuple[int, float]]:
    """The candidate with the least absolute error for each level of demand, judged on the periods
    from ``p<shift>`` back, each predicted from the periods before it."""
    candidates = [(span, factor) for span in SPANS for factor in FACTORS]
    trials = F.explode(
        F.array(*[
            F.struct(
                _level(t + 1).alias("level"),
                *[F.abs(_prediction(t + 1, *c) - F.col(f"p{t}")).alias(f"e{i}") for i, c in enumerate(candidates)],
            )
            for t in range(shift, shift + TRIALS)
        ])
    )
    errors = history.select(trials.alias("trial")).select("trial.*")
    totals = errors.groupBy("level").agg(*[F.sum(f"e{i}").alias(f"e{i}") for i in range(len(candidates))])
    best = {}
    for level, *sums in totals.collect():  # seven rows at most
        best[level] = candidates[min(range(len(candidates)), key=lambda i: sums[i])]
    return best


def forecast_col(best: dict[int, tuple[int, float]], first: int) -> Column:
    """Forecast for the period before ``p<first>`` by the candidate of the material's level."""
    out = _prediction(first, 3, 1.0)
    for level, candidate in best.items():
        out = F.when(_level(first) == level, _prediction(first, *candidate)).otherwise(out)
    return out


def demand_forecast(history: DataFrame) -> DataFrame:
    """Per material: the last period's demand, its forecast as made when it began, and the next period's.

    ``history`` has a column for each of ``PERIODS`` periods. It is read several times, so it should
    be a stored table.
    """
    return history.select(
        "material_id",
        F.col("p0").alias("holdout_actual"),
        forecast_col(best_candidates(history, 1), 1).alias("holdout_forecast"),
        forecast_col(best_candidates(history, 0), 0).alias("forecast_units"),
    )
