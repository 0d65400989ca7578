"""Applications: dealing tables out by application, the customer-and-time key and its collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Monthly rows for one task. Sorting and summing them up takes about 1 GB of memory.
TASK_ROWS = 100_000


def by_application(df: DataFrame, months: int) -> DataFrame:
    """``df``, hash-partitioned by application id, for work on ``months`` monthly rows in all.

    Bureau rows take up to a hundred times more memory than shuffled bytes. Spark merges
    partitions by their bytes, so once there are more rows than its tasks should hold at a
    time, the number of partitions follows the rows. Tables dealt out for the same
    ``months`` are partitioned alike.
    """
    spark = df.sparkSession
    if months <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return df.repartition("application_id")
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-months // TASK_ROWS)), "application_id")


def derived_key(customer_id, as_of):
    """customer_id + '_' + as_of as yyyyMMddHHmmss; null without an as-of time.

    The time is read as written, so the session's time zone plays no part.
    """
    return F.concat(customer_id, F.lit("_"), F.regexp_replace(F.substring(as_of.cast("string"), 1, 19), "[^0-9]", ""))


def application_key(applications: DataFrame) -> DataFrame:
    """Each application's derived key and whether another application shares it.

    Keys held more than once are found with a map-side combined count, then
    joined back.  Applications without a key join on a key of their own (their
    id, marked so it cannot equal a real key), so a mass of missing as-of times
    spreads over all partitions instead of landing in one.
    """
    keyed = applications.select("application_id", "customer_id",
                                derived_key(F.col("customer_id"), F.col("as_of"))
                                .alias("derived_key"))
    repeated = (keyed.where(F.col("derived_key").isNotNull()).groupBy("derived_key")
                .agg(F.count(F.lit(1)).alias("holders"))
                .where(F.col("holders") > 1)
                .select(F.col("derived_key").alias("join_key"), F.lit(True).alias("shared")))
    own_key = F.coalesce(F.col("derived_key"),
                         F.concat(F.lit("\u0000"), F.col("application_id").cast("string")))
    return (keyed.withColumn("join_key", own_key)
            .join(repeated, "join_key", "left")
            .select("application_id", "customer_id", "derived_key",
                    F.coalesce(F.col("shared"), F.lit(False)).alias("shared")))
