"""Weight-of-evidence scorecard: validation, WoE encoding, probability, score, points.

The scorecard is two small tables: ``scorecard_bins(feature, lower, upper, woe,
is_missing)`` with bins ``[lower, upper)`` (a null bound is open) plus one
missing-value row per feature, and ``scorecard_coefficients(feature, beta)``
whose row ``const`` is the intercept.  It is the only data brought to the
driver: its size is checked first, it is validated, and then folded into
literal ``CASE WHEN`` expressions, so scoring is a projection that runs inside
whole-stage code generation with no join and no broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.features_spec import FEATURES, SCORE_FACTOR, SCORE_OFFSET
from scorewright.functions.numbers import round_half_even

INTERCEPT = "const"
# Upper bound on the rows of the required features that are brought to the driver.
MAX_SCORECARD_ROWS = 10_000


class ScorecardError(ValueError):
    """The scorecard is incomplete or inconsistent."""


@dataclass(frozen=True)
class FeatureBins:
    bins: tuple[tuple[float | None, float | None, float], ...]  # (lower, upper, woe), sorted
    missing_woe: float
    beta: float


@dataclass(frozen=True)
class Scorecard:
    features: dict[str, FeatureBins]
    intercept: float
    offset: float = SCORE_OFFSET
    factor: float = SCORE_FACTOR


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_SCORECARD_ROWS + 1).collect()
    if len(rows) > MAX_SCORECARD_ROWS:
        raise ScorecardError(f"{what} has more than {MAX_SCORECARD_ROWS} rows")
    return rows


def _check_bins(feature: str, bins: list[tuple[float | None, float | None, float]]) -> None:
    if not bins:
        raise ScorecardError(f"feature {feature} has no bins")
    ordered = sorted(bins, key=lambda b: -math.inf if b[0] is None else b[0])
    if ordered[0][0] is not None:
        raise ScorecardError(f"feature {feature}: the lowest bin must be open below")
    if ordered[-1][1] is not None:
        raise ScorecardError(f"feature {feature}: the highest bin must be open above")
    for lower, upper, _ in ordered:
        if lower is not None and upper is not None and not lower < upper:
            raise ScorecardError(f"feature {feature}: empty bin [{lower}, {upper})")
    for (_, upper, _), (lower, _, _) in zip(ordered, ordered[1:]):
        if upper is None or lower is None or upper != lower:
            raise ScorecardError(
                f"feature {feature}: bins overlap or leave a gap at {upper} / {lower}")


def read_scorecard(bins: DataFrame, coefficients: DataFrame,
                   features: tuple[str, ...] = FEATURES) -> Scorecard:
    """Validates the scorecard tables and returns them as a ``Scorecard``.

    Raises ``ScorecardError`` when a required feature lacks a coefficient, a
    single missing-value row or bins, when the intercept is absent, or when a
    feature's bins overlap or leave gaps.  Extra features are ignored.
    """
    coef_rows = _bounded_rows(
        coefficients.where(F.col("feature").isin(*features, INTERCEPT)).select("feature", "beta"),
        "scorecard_coefficients")
    bin_rows = _bounded_rows(
        bins.where(F.col("feature").isin(*features))
        .select("feature", "lower", "upper", "woe", "is_missing"), "scorecard_bins")
    betas: dict[str, list[float]] = {}
    for r in coef_rows:
        betas.setdefault(r["feature"], []).append(r["beta"])
    for name in (*features, INTERCEPT):
        values = betas.get(name, [])
        if len(values) != 1 or values[0] is None:
            raise ScorecardError(f"coefficient {name} must appear exactly once with a value")
    parsed = {}
    for name in features:
        rows = [r for r in bin_rows if r["feature"] == name]
        missing = [r["woe"] for r in rows if r["is_missing"]]
        if len(missing) != 1 or missing[0] is None:
            raise ScorecardError(f"feature {name} needs exactly one missing-value row")
        regular = [(r["lower"], r["upper"], r["woe"]) for r in rows if not r["is_missing"]]
        if any(w is None for _, _, w in regular):
            raise ScorecardError(f"feature {name} has a bin without a weight of evidence")
        _check_bins(name, regular)
        ordered = tuple(sorted(regular, key=lambda b: -math.inf if b[0] is None else b[0]))
        parsed[name] = FeatureBins(ordered, float(missing[0]), float(betas[name][0]))
    return Scorecard(parsed, float(betas[INTERCEPT][0]))


def scorecard_bins_table(bins: DataFrame, coefficients: DataFrame,
                         features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per regular bin of a required feature, with its missing WoE and beta.

    The scorecard is validated first; an invalid one raises ``ScorecardError``.
    """
    read_scorecard(bins, coefficients, features)
    regular = bins.where(~F.col("is_missing") & F.col("feature").isin(*features))
    missing = (bins.where(F.col("is_missing"))
               .select("feature", F.col("woe").alias("missing_woe")))
    return (regular.join(missing, "feature", "left").join(coefficients, "feature", "left")
            .select("feature", "lower", "upper", "woe", "missing_woe", "beta"))


def woe_column(value: Column, spec: FeatureBins) -> Column:
    """WoE of the bin holding ``value``; a value equal to a split falls in the upper bin."""
    expr = F.when(value.isNull(), F.lit(spec.missing_woe))
    for _, upper, woe in spec.bins[:-1]:
        expr = expr.when(value < F.lit(upper), F.lit(woe))
    return expr.otherwise(F.lit(spec.bins[-1][2]))


def woe_columns(card: Scorecard, prefix: str = "woe_") -> dict[str, Column]:
    return {f"{prefix}{name}": woe_column(F.col(name), spec)
            for name, spec in card.features.items()}


def log_odds(card: Scorecard, woe_prefix: str = "woe_") -> Column:
    """z = intercept + sum of beta * WoE, coefficients matched by feature name."""
    z = F.lit(card.intercept)
    for name, spec in card.features.items():
        z = z + F.lit(spec.beta) * F.col(f"{woe_prefix}{name}")
    return z


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score(z: Column, card: Scorecard) -> Column:
    """offset - factor * z, rounded half to even; equal to offset + factor * ln((1-p)/p)."""
    return round_half_even(F.lit(card.offset) - F.lit(card.factor) * z).cast("bigint")


def points_columns(card: Scorecard, woe_prefix: str = "woe_") -> dict[str, Column]:
    """Points per feature: -(woe*beta + intercept/n) * factor + offset/n, to 2 decimals."""
    return {f"points_{name}": _points(card, name, F.col(f"{woe_prefix}{name}"))
            for name in card.features}


def _points(card: Scorecard, name: str, woe: Column) -> Column:
    n = float(len(card.features))
    raw = (-(woe * F.lit(card.features[name].beta) + F.lit(card.intercept / n))
           * F.lit(card.factor) + F.lit(card.offset / n))
    return round_half_even(raw, 2)


def woe_transform(features: DataFrame, card: Scorecard, key: str = "application_id") -> DataFrame:
    return features.select(key, *[c.alias(n) for n, c in woe_columns(card).items()])


def predict_probability(features: DataFrame, card: Scorecard,
                        key: str = "application_id") -> DataFrame:
    woe = woe_transform(features, card, key)
    z = log_odds(card)
    return woe.select(key, z.alias("z"), probability(z).alias("probability"))


def scale_score(features: DataFrame, card: Scorecard, key: str = "application_id") -> DataFrame:
    woe = woe_transform(features, card, key)
    return woe.select(key, score(log_odds(card), card).alias("score"))


def feature_points(features: DataFrame, card: Scorecard,
                   key: str = "application_id") -> DataFrame:
    woe = woe_transform(features, card, key)
    return woe.select(key, *[c.alias(n) for n, c in points_columns(card).items()])


def score_reasons(features: DataFrame, card: Scorecard,
                  key: str = "application_id") -> DataFrame:
    """The features that cost each application points, costliest first.

    A feature's loss is the distance to the best of its bins, the missing-value row
    included. Equal losses go by feature name. An application that is in its best bin
    everywhere has no row. The nine losses are ranked within their row, without a shuffle.
    """
    losses = []
    for name, spec in card.features.items():
        woes = (spec.missing_woe, *(woe for _, _, woe in spec.bins))
        best = F.array_max(F.array(*[_points(card, name, F.lit(woe)) for woe in woes]))
        points = F.col(f"points_{name}")
        lost = round_half_even(best - points, 2)
        losses.append(F.struct((-lost).alias("order"), F.lit(name).alias("feature"),
                               points.alias("points"), best.alias("best_points"),
                               lost.alias("points_lost")))
    ranked = F.array_sort(F.filter(F.array(*losses), lambda x: x["points_lost"] > 0))
    return (feature_points(features, card, key)
            .select(key, F.posexplode(ranked).alias("at", "reason"))
            .select(key, (F.col("at") + 1).alias("reason_rank"), "reason.feature",
                    "reason.points", "reason.best_points", "reason.points_lost"))


def score_features(features: DataFrame, card: Scorecard,
                   key: str = "application_id") -> DataFrame:
    """Response rows: key, probability, score, features (null shown as -1), points.

    Features are encoded before the -1 filling, so a missing value is scored
    with its missing-value WoE, never as -1.
    """
    names = list(card.features)
    woe = features.select(key, *names, *[c.alias(n) for n, c in woe_columns(card).items()])
    z = log_odds(card)
    points = points_columns(card)
    return woe.select(
        key,
        probability(z).alias("probability"),
        score(z, card).alias("score"),
        *[F.coalesce(F.col(n), F.lit(-1.0)).alias(n) for n in names],
        *[c.alias(n) for n, c in points.items()],
    )
