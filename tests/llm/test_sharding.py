"""The shard table is fair and stable, and placement is a function of the key."""

from collections import Counter

import pytest

from scorewright.llm.sharding import assign_shards, fill_table, write_shards

SHARDS = [f"s{i}" for i in range(10)]


def test_shares_are_equal_and_few_slots_move():
    table, fewer = fill_table(SHARDS, 10_007), fill_table(SHARDS[:-1], 10_007)
    assert set(Counter(table).values()) <= {1000, 1001}
    stayed = sum(a == b for a, b in zip(table, fewer))
    assert stayed > 0.75 * 10_007  # nine tenths at best


def test_bad_tables_are_refused():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 8), (SHARDS, 7)):
        with pytest.raises(ValueError):
            fill_table(shards, slots)


def test_placement(spark, tmp_path):
    docs = spark.range(20_000).selectExpr("id % 10000 AS doc_id", "id AS slot", "'x' AS shard")
    placed = assign_shards(docs, "doc_id", SHARDS).select("row.doc_id", "shard")
    assert placed.count() == 20_000
    assert placed.distinct().count() == 10_000
    assert max(r["count"] for r in placed.groupBy("shard").count().collect()) < 2_400
    write_shards(docs, "doc_id", SHARDS, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 20_000 and {r.shard for r in back.select("shard").distinct().collect()} == set(SHARDS)


def test_rows_without_a_key_are_spread(spark):
    docs = spark.range(5_000).selectExpr("CAST(NULL AS long) AS doc_id", "CAST(id AS string) AS text")
    assert assign_shards(docs, "doc_id", SHARDS).select("shard").distinct().count() == 10
    assert assign_shards(docs.limit(0), "doc_id", SHARDS).count() == 0
