"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.session import shared_folder

#: Tables are broadcast up to this size in memory.
BROADCAST_BYTES = 128 << 20
#: What a row of a broadcast table takes besides its values.
_ROW_BYTES = 48
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under the shared folder, and read from there.

    What reads the result again doesn't compute ``frame`` again, not even when executors
    are lost. The files go when the session's JVM ends.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/scorewright/intermediate/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    table = spark.read.schema(frame.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes ``stored`` tables that nothing will read again.

    Collecting garbage then lets Spark delete the shuffle files behind them as well, which
    would otherwise fill the executors' disks until the JVM happens to do so.
    """
    for table in tables:
        jvm, configuration = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(configuration).delete(path, True)
    jvm.System.gc()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A stored ``table`` of numbers, to be broadcast if it is small enough; else joined by a shuffle."""
    return F.broadcast(table) if table.count() * (_ROW_BYTES + 8 * len(table.columns)) <= BROADCAST_BYTES else table
