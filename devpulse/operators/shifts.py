"""Lasting changes in how busy a repository is, as opposed to bursts of a day.

A repository's days are cut into periods so that the daily values lie close to their
period's mean, and every cut has a price.  A burst of a day does not pay for the two
cuts around it, since a period lasts at least a week.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 7
_EQUAL = 1e-6
_ROWS = 256


def best_cuts(values: np.ndarray, penalty: float) -> list[list[int]]:
    """For each row of daily values, the cheapest cuts (first days of new periods, rising).

    Of totals within a millionth of the least, the fewest cuts win, then the earliest last
    one, then the earliest one before it, and so on."""
    n = values.shape[1]
    sums = np.pad(values.cumsum(axis=1), ((0, 0), (1, 0)))
    squares = np.pad((values**2).cumsum(axis=1), ((0, 0), (1, 0)))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    days = np.maximum(end - start, 1)
    # cost[row, s, e]: squared distances from the mean over the days s to e - 1
    cost = squares[:, None, :] - squares[:, :, None] - (sums[:, None, :] - sums[:, :, None]) ** 2 / days
    cost[:, end - start < PERIOD_DAYS] = np.inf
    # best[k][row, e]: the least cost of the first e days with k cuts
    best = [cost[:, 0]]
    for _ in range(n // PERIOD_DAYS - 1):
        best.append((best[-1][:, :, None] + cost).min(axis=1))
    totals = np.array([own[:, n] + penalty * k for k, own in enumerate(best)])
    bounds = totals.min(axis=0) + _EQUAL
    found = []
    for row, bound in enumerate(bounds):
        k = int(np.argmax(totals[:, row] <= bound))
        left, last, cuts = bound - penalty * k, n, []
        while k:
            k -= 1
            last_cut = int(np.argmax(best[k][row] + cost[row, :, last] <= left))
            left -= cost[row, last_cut, last]
            last = last_cut
            cuts.append(last)
        found.append(cuts[::-1])
    return found


def repo_activity_shifts(events: DataFrame, penalty: float = 10, days: int = 90) -> DataFrame:
    """Per repository and lasting change within the last ``days`` days: the first day of the new
    period, and the mean daily events in the periods before and after it.

    Repositories whose values vary by less than the price of one cut are left out first."""
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    if last is None:
        return events.select("repo", "event_date", F.lit(0.0).alias("mean_before"), F.lit(0.0).alias("mean_after")).limit(0)
    first = max(first, last - dt.timedelta(days=days - 1))
    n = (last - first).days + 1
    day = F.datediff("event_date", F.lit(first))
    daily = events.where((F.col("repo") != "") & (F.col("event_date") >= F.lit(first))).groupBy("repo", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    roots = F.sum(2 * F.sqrt("n"))
    variation = 4 * F.sum("n") - roots * roots / n
    busy = daily.groupBy("repo").agg(F.collect_list(F.struct("day", "n")).alias("counts"), variation.alias("variation"))
    if n < 2 * PERIOD_DAYS:
        busy = busy.limit(0)

    @F.pandas_udf("array<struct<day:int,mean_before:double,mean_after:double>>")
    def shifts(counts: pd.Series) -> pd.Series:
        found: list[list[tuple[int, float, float]]] = []
        for at in range(0, len(counts), _ROWS):
            own = counts.iloc[at : at + _ROWS]
            rows = np.zeros((len(own), n))
            for row, entries in enumerate(own):
                for entry in entries:
                    rows[row, entry["day"]] = entry["n"]
            for row, cuts in zip(rows, best_cuts(2 * np.sqrt(rows), penalty), strict=True):
                edges = [0, *cuts, n]
                means = [float(row[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
                found.append([(cut, means[i], means[i + 1]) for i, cut in enumerate(cuts)])
        return pd.Series(found, dtype=object)

    cut = busy.where(F.col("variation") > penalty).select("repo", F.explode(shifts("counts")).alias("cut"))
    return cut.select("repo", F.date_add(F.lit(first), F.col("cut.day")).alias("event_date"), "cut.mean_before", "cut.mean_after")
