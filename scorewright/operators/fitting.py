"""Scorecard coefficients from observed outcomes, by penalised logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.operators.scorecard import INTERCEPT, Scorecard, woe_columns


def fit_coefficients(observed: DataFrame, card: Scorecard) -> dict[str, float | None]:
    """The coefficient of each feature of ``card`` and the intercept, fitted to ``observed(bad, ...)``.

    Features enter with the weight of evidence of their bin. The coefficients minimise the log
    loss summed over all applications plus half the sum of their squares; the intercept is not
    penalised. Without goods or without bads there is no solution, and all are null.

    Applications in the same bins of all features are counted together before the fit.
    """
    names = list(card.features)
    woe = woe_columns(card)
    coded = observed.select(F.col("bad").cast("double").alias("label"), F.array(*[woe[f"woe_{name}"] for name in names]).alias("woe"))
    counted = coded.groupBy("label", "woe").agg(F.count("*").cast("double").alias("n")).persist()
    try:
        classes = {r["label"]: r["n"] for r in counted.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        if len(classes) < 2:
            return dict.fromkeys((*names, INTERCEPT))
        # The library divides the loss by the number of applications, so the penalty is divided too.
        regression = LogisticRegression(featuresCol="woe", labelCol="label", weightCol="n", regParam=1 / sum(classes.values()),
                                        standardization=False, tol=1e-15, maxIter=1000)
        model = regression.fit(counted.withColumn("woe", array_to_vector("woe")))
        return {**dict(zip(names, map(float, model.coefficients))), INTERCEPT: float(model.intercept)}
    finally:
        counted.unpersist()
