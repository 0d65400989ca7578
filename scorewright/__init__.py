"""scorewright: credit-bureau features and scorecard scoring on Spark.

The library turns credit-bureau reports (raw JSON requests, or a flat bureau
extract) into the nine scorecard features, weights of evidence, a default
probability, an integer score and points per feature.  Every step is a
DataFrame transformation built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.
"""

from scorewright.features_spec import FEATURES, LOOKBACK_FEATURES

__all__ = ["FEATURES", "LOOKBACK_FEATURES"]
