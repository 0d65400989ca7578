"""How far applications have moved over the scoring bins since a base year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.operators.scorecard import FeatureBins, Scorecard

#: A smaller share of applications counts as this one, so that empty bins have a finite part.
LEAST_SHARE = 0.0001


def bin_number(value: Column, spec: FeatureBins) -> Column:
    """The bin that holds ``value``, from 1; 0 for a missing value."""
    found = F.when(value.isNull(), F.lit(0))
    for number, (_, upper, _) in enumerate(spec.bins[:-1], 1):
        found = found.when(value < F.lit(upper), F.lit(number))
    return found.otherwise(F.lit(len(spec.bins)))


def stability(features: DataFrame, card: Scorecard, base_year: int) -> DataFrame:
    """``month, feature, applications, missing, psi`` for every month with an application.

    ``psi`` is the population stability index of the month against all of ``base_year``: the
    sum over all bins of ``(p - q) * ln(p / q)``, with the bin's shares of both. It is null
    without applications in the base year. Applications without an as-of time don't count.
    """
    placed = F.array(*[F.struct(F.lit(name).alias("feature"), bin_number(F.col(name), spec).alias("bin")) for name, spec in card.features.items()])
    # Summed up before the shuffle to a row per month, feature and bin.
    counted = (features.where("as_of IS NOT NULL").select(F.trunc(F.to_date("as_of"), "month").alias("month"), F.inline(placed))
               .groupBy("month", "feature", "bin").agg(F.count("*").alias("n")))

    def spread(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("applications"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))

    base = spread(counted.where(F.year("month") == base_year).groupBy("feature", "bin").agg(F.sum("n").alias("n")), "feature")
    base = base.select("feature", F.col("applications").alias("base_applications"), F.col("bins").alias("base_bins"))
    last_bin = F.create_map(*[F.lit(x) for name, spec in card.features.items() for x in (name, len(spec.bins))])[F.col("feature")]

    def share(bins: str, total: str, number: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(bins, number), F.lit(0)) / F.col(total), F.lit(LEAST_SHARE))

    def part(total: Column, number: Column) -> Column:
        p, q = share("bins", "applications", number), share("base_bins", "base_applications", number)
        return total + (p - q) * F.log(p / q)

    psi = F.aggregate(F.sequence(F.lit(0), last_bin), F.lit(0.0), part)
    return spread(counted, "month", "feature").join(base, "feature", "left").select(
        "month", "feature", "applications", F.coalesce(F.try_element_at("bins", F.lit(0)), F.lit(0)).alias("missing"),
        F.when(F.col("base_applications") > 0, psi).alias("psi"))
