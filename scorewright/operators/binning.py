"""New scoring bins from observed outcomes.

The values of a feature are counted and put in order by Spark, spread over tasks by value, so
neither a feature nor a frequent value has to fit into one of them. What the choice of splits
needs is small: the goods and bads below each of at most 19 candidate splits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.operators.customers import STRETCH

#: Candidate splits cut a feature's values into so many parts, and a bin holds one part at least.
PARTS = 20
#: Features are rounded to so many decimals before they are binned.
DIGITS = 6
#: Sets of splits whose information differs by less are equally good.
TOLERANCE = 1e-9

BINS_SCHEMA = "feature string, is_missing boolean, lower double, upper double, goods bigint, bads bigint, woe double"


def value_counts(observed: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """``feature, value, goods, bads`` for each distinct value, null included, of ``observed(bad, ...)``."""
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), F.round(name, DIGITS).alias("value")) for name in features])
    return observed.select("bad", F.inline(cells)).groupBy("feature", "value").agg(
        F.count_if(~F.col("bad")).alias("goods"), F.count_if("bad").alias("bads"))


def candidate_splits(stretches: DataFrame) -> DataFrame:
    """``feature, value, goods_below, bads_below`` for the values at every twentieth of a feature.

    ``stretches`` is a written result of ``in_stretches`` along ``feature, value``. Each stretch is
    summed up by itself; what lies below it comes from the sums of the stretches before.
    """
    known = stretches.where("value IS NOT NULL")
    sums = known.groupBy("feature", STRETCH).agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    start = sums.select("feature", STRETCH, F.sum(F.col("goods") + F.col("bads")).over(feature).alias("n"),
                        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("goods", "bads")])
    lower = Window.partitionBy(STRETCH, "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    # One row per stretch and feature in it, so about as many as there are partitions.
    placed = known.join(F.broadcast(start), ["feature", STRETCH]).withColumns(
        {f"{c}_below": F.col(f"{c}_before") + F.coalesce(F.sum(c).over(lower), F.lit(0)) for c in ("goods", "bads")})
    here = f"exists(sequence(1, {PARTS - 1}), i -> i * n div {PARTS} - goods_below - bads_below BETWEEN 0 AND goods + bads - 1)"
    return placed.where(here).select("feature", "value", "goods_below", "bads_below")


def choose_splits(below: list[tuple[int, int]], all_goods: int, all_bads: int) -> tuple[int, ...]:
    """The best splits, as positions in ``below``: goods and bads under each edge, both ends included.

    Every bin holds a twentieth of the values, a good and a bad, and the bad rate rises or falls
    throughout. The splits carry the most information, ``(g - b) * ln(g / b)`` summed over the
    bins; of equally good ones the fewest win, then the lowest. Nothing allowed: no split.
    """
    end = len(below) - 1
    allowed = {}
    for high in range(1, end + 1):
        for low in range(high):
            goods, bads = (below[high][k] - below[low][k] for k in (0, 1))
            if goods and bads and PARTS * (goods + bads) >= sum(below[end]):
                g, b = goods / all_goods, bads / all_bads
                allowed[low, high] = (goods, bads, (g - b) * math.log(g / b))

    def better(a: tuple, b: tuple | None) -> bool:
        return b is None or a[0] > b[0] + TOLERANCE or (a[0] >= b[0] - TOLERANCE and a[1] < b[1])

    ends = []
    for rising in (True, False):
        # For every bin, the best way to reach it with each number of splits.
        ways: dict[tuple[int, int], dict[int, tuple[float, tuple[int, ...]]]] = {}
        for (low, high), (goods, bads, gain) in allowed.items():
            found = {0: (gain, ())} if low == 0 else {}
            for lowest in range(low):
                if (lowest, low) not in ways:
                    continue
                goods_before, bads_before, _ = allowed[lowest, low]
                change = bads * goods_before - bads_before * goods
                if change > 0 if rising else change < 0:
                    for count, (value, splits) in ways[lowest, low].items():
                        way = (value + gain, (*splits, low))
                        if better(way, found.get(count + 1)):
                            found[count + 1] = way
            ways[low, high] = found
        ends += [way for (_, high), found in ways.items() if high == end for way in found.values()]
    most = max((value for value, _ in ends), default=0)
    return min((splits for value, splits in ends if value >= most - TOLERANCE), key=lambda s: (len(s), s), default=())


def fit_bins(stretches: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """New bins of all ``features`` with their goods, bads and weights of evidence.

    ``stretches`` holds ``value_counts``, cut along ``feature, value`` and written. Each feature
    also has a row for missing values. A bin without goods or without bads weighs 0.
    """
    totals = {(r["feature"], r["missing"]): (r["goods"], r["bads"]) for r in stretches.groupBy(
        "feature", F.isnull("value").alias("missing")).agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads")).collect()}
    candidates: dict[str, list] = {name: [] for name in features}
    for row in candidate_splits(stretches).collect():  # at most 19 a feature
        candidates[row["feature"]].append(tuple(row)[1:])
    rows = []
    for name in features:
        known, missing = (totals.get((name, m), (0, 0)) for m in (False, True))
        all_goods, all_bads = known[0] + missing[0], known[1] + missing[1]
        values = sorted(candidates[name])
        below = [(0, 0), *((goods, bads) for _, goods, bads in values), known]
        edges = [0, *choose_splits(below, all_goods, all_bads), len(below) - 1]
        bounds = [None, *(values[i - 1][0] for i in edges[1:-1]), None]
        bins = [(False, bounds[k], bounds[k + 1], *(below[edges[k + 1]][c] - below[edges[k]][c] for c in (0, 1))) for k in range(len(edges) - 1)]
        for *bounded, goods, bads in (*bins, (True, None, None, *missing)):
            woe = math.log((goods / all_goods) / (bads / all_bads)) if goods and bads else 0.0
            rows.append((name, *bounded, goods, bads, woe))
    return stretches.sparkSession.createDataFrame(rows, BINS_SCHEMA)
