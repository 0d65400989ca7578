"""How well scores told good from bad applications, once the outcomes are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.numbers import EXACT_TYPE


def backtest(scored: DataFrame) -> DataFrame:
    """``month, applications, bads, expected_bads, auc, ks`` from ``month, score, probability, bad``.

    ``auc`` is the share of pairs of a bad and a good application in which the bad one has the
    lower score, equal scores counting half. ``ks`` is the largest distance between the shares
    of bads and of goods up to a score. Both are null without bads or without goods.

    Applications are first counted by month and score. No pair is ever formed, and a month
    has at most one row for each score that occurs.
    """
    counted = scored.groupBy("month", "score").agg(
        F.count_if("bad").alias("bads"), F.count_if(~F.col("bad")).alias("goods"),
        F.sum(F.col("probability").cast(EXACT_TYPE)).alias("expected"))
    month = Window.partitionBy("month")
    up_to = month.orderBy("score")
    ranked = counted.withColumns({
        "bads_up_to": F.sum("bads").over(up_to), "goods_up_to": F.sum("goods").over(up_to),
        "all_bads": F.sum("bads").over(month), "all_goods": F.sum("goods").over(month)})
    goods_above = F.col("all_goods") - F.col("goods_up_to") + F.col("goods") / 2
    distance = F.abs(F.try_divide("bads_up_to", "all_bads") - F.try_divide("goods_up_to", "all_goods"))
    return ranked.groupBy("month").agg(
        F.sum(F.col("bads") + F.col("goods")).alias("applications"), F.sum("bads").alias("bads"),
        F.sum("expected").cast("double").alias("expected_bads"),
        F.try_divide(F.sum(F.col("bads") * goods_above), F.first("all_bads").cast("double") * F.first("all_goods")).alias("auc"),
        F.max(distance).alias("ks"))
