"""Days on which a supplier pathway's technical failure rate shifted.

A pathway's days are cut into periods of steady rate.  Each period costs its
misfit (minus twice the log likelihood at its own rate) and a fixed price, and
dynamic programming over the days finds the cheapest of all possible cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlens import schema as S

TIE = 1e-9


def misfit(rows: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Minus twice the log likelihood of periods with these counts, each at its own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        failed = np.where(failures > 0, failures * np.log(failures / rows), 0.0)
        passed = np.where(rows > failures, (rows - failures) * np.log((rows - failures) / rows), 0.0)
    return -2 * (failed + passed)


def cheapest_cut(rows: np.ndarray, failures: np.ndarray, price: float) -> list[int]:
    """First day of each period of the cheapest cut; ties go to fewer periods, then to earlier starts."""
    days = len(rows)
    row_sums, failure_sums = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (rows, failures))
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in reversed(range(days)):  # the best cut of the days from ``first`` on
        ends = np.arange(first + 1, days + 1)
        total = price + misfit(row_sums[ends] - row_sums[first], failure_sums[ends] - failure_sums[first]) + cost[ends]
        tied = ends[total <= total.min() + TIE]
        tied = tied[periods[tied] == periods[tied].min()]
        following[first] = tied[0]
        cost[first], periods[first] = total[tied[0] - first - 1], periods[tied[0]] + 1
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = int(following[at])
    return starts


def failure_rate_change_points(transfers: DataFrame, price: float = 8.0) -> DataFrame:
    """Periods of steady technical failure rate per supplier pathway, in order; one if it never shifted.

    ``price`` is what a further period must gain in fit: the greater, the fewer
    shifts.  Transfers without a date are left out.  Counting comes first, so a
    task sees one row per day of its pathway.
    """
    pathway = [S.REQUESTING_SUPPLIER, S.SENDING_SUPPLIER]
    failed = F.coalesce(F.col(S.STATUS) == S.TECHNICAL_FAILURE, F.lit(False))
    days = (
        transfers.filter(F.col(S.DATE_REQUESTED).isNotNull())
        .groupBy(*pathway, F.to_date(S.DATE_REQUESTED).alias("day"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.count_if(failed).alias("technical_failures"))
    )

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        starts = cheapest_cut(series["transfers"].to_numpy(), series["technical_failures"].to_numpy(), price)
        ends = np.array([*starts[1:], len(series)])
        return pd.DataFrame(
            {
                S.REQUESTING_SUPPLIER: series[S.REQUESTING_SUPPLIER].iloc[0],
                S.SENDING_SUPPLIER: series[S.SENDING_SUPPLIER].iloc[0],
                "period": np.arange(1, len(starts) + 1),
                "first_day": series["day"].to_numpy()[starts],
                "last_day": series["day"].to_numpy()[ends - 1],
                "transfers": np.add.reduceat(series["transfers"].to_numpy(), starts),
                "technical_failures": np.add.reduceat(series["technical_failures"].to_numpy(), starts),
            }
        )

    schema = f"{pathway[0]} string, {pathway[1]} string, period int, first_day date, last_day date, transfers long, technical_failures long"
    return days.groupBy(*pathway).applyInPandas(cut, schema)
