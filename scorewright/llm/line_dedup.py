"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared as lower-case words. A line repeats an earlier one when both have the
same words, or when one inserted, deleted or replaced word makes them equal and the
shorter has at least ``MIN_WORDS`` words. Every line that repeats an earlier line goes;
"earlier" is by document id, then by place in the document.

Near repeats meet in a deletion neighbourhood: each line emits a hashed key for every
way to leave out one word, and lines with an equal key are compared. Only lines that can
have a partner emit keys: one edit leaves either the first or the last half of the words
alone, so a line looks for partners only where one of its halves occurs in another line,
and leaves out words only in the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.columns import once, text_key
from scorewright.llm.storage import discard, stored

MIN_WORDS = 5
#: More words than this are hashed one by one, so that a hash without one of them needs no text.
TEXT_WORDS = 200
#: Key sets up to this number of rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_KEYS = 20_000_000
_RUN = 500


def _word_count(words: str | Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1


def _placed(words: str | Column) -> Column:
    """For each word its hash ``here``, and the one it has ``before``, a place nearer to the start."""
    return F.transform(F.split(words, " "), lambda word, i: F.struct(
        F.xxhash64(word, i).alias("here"), F.xxhash64(word, i - 1).alias("before")))


def _joint(placed: Column, side: str) -> Column:
    return F.aggregate(placed, F.lit(0).cast("long"), lambda joint, word: joint.bitwiseXOR(word[side]))


def _hash(words: str | Column, n: str | Column) -> Column:
    return F.when(F.col(n) <= TEXT_WORDS, F.xxhash64(words)).otherwise(_joint(_placed(words), "here"))


def _hashes_without_one(words: str | Column) -> Column:
    """For each of many words, the hash of all the others, in one pass.

    ``joint`` covers the words passed where they are and the rest a place nearer to the
    start. The hashes are gathered in runs, since every addition copies an array.
    """
    def step(state: Column, word: Column) -> Column:
        found, full = state["joint"].bitwiseXOR(word["before"]), F.size(state["run"]) >= _RUN
        return F.struct(F.when(full, F.array_append(state["runs"], state["run"])).otherwise(state["runs"]).alias("runs"),
                        F.when(full, F.array(found)).otherwise(F.array_append(state["run"], found)).alias("run"),
                        found.bitwiseXOR(word["here"]).alias("joint"))

    placed = _placed(words)
    start = F.struct(F.array().cast("array<array<long>>").alias("runs"), F.array().cast("array<long>").alias("run"),
                     _joint(placed, "before").alias("joint"))
    return F.aggregate(placed, start, step, lambda state: F.flatten(F.array_append(state["runs"], state["run"])))


def _lines(docs: DataFrame) -> DataFrame:
    """``at, words, n, hash`` of every line with a word; ``at`` is where, and sorts by age."""
    lines = (docs.select("doc_id", "text", once(text_key()).alias("text_key"))
             .select("doc_id", "text_key", F.posexplode_outer(F.split("text", "\n")).alias("line", "words")))
    words = F.btrim(F.lower("words"), F.lit(" \t\r"))
    words = F.when(F.contains(words, F.lit("  ")), F.regexp_replace(words, " +", " ")).otherwise(words)
    found = lines.select(F.struct("doc_id", "text_key", "line").alias("at"), once(words).alias("words")).where("words <> ''")
    return found.withColumn("n", _word_count("words")).withColumn("hash", _hash("words", "n"))


def _first_words(words: str | Column, count: Column) -> Column:
    """The first ``count`` words, or for a negative ``count`` the last."""
    return F.call_function("substring_index", words, F.lit(" "), count)


def _halves() -> Column:
    """The first and last halves that a line can share with one an edit away.

    With each, its hash and the places of the words outside it.
    """
    def pair(size: Column) -> Column:
        hashed = lambda side, count: F.xxhash64(F.lit(side), size, _first_words("words", count))
        return F.array(F.struct(hashed("first", size).alias("half"), (size + 1).alias("low"), F.col("n").alias("high")),
                       F.struct(hashed("last", -size).alias("half"), F.lit(1).alias("low"), (F.col("n") - size).alias("high")))

    odd, larger, smaller = F.col("n") % 2 == 1, F.floor(F.col("n") / 2).cast("int"), F.floor((F.col("n") - 1) / 2).cast("int")
    return F.when(F.col("n") < MIN_WORDS, F.array()).when(odd, pair(larger)).otherwise(F.concat(pair(larger), pair(smaller)))


def _without(words: str | Column, n: Column) -> Column:
    """The words without the one at place ``gap``, counted from 1."""
    before, after = _first_words(words, F.col("gap") - 1), _first_words(words, F.col("gap") - n)
    return F.concat_ws(" ", F.nullif(before, F.lit("")), F.nullif(after, F.lit("")))


def _held(keys: DataFrame, name: str) -> DataFrame:
    """``keys``, stored, and to be broadcast if they are few enough."""
    table = stored(keys, name)
    return F.broadcast(table) if table.count() <= BROADCAST_KEYS else table


def _near_repeats(index: DataFrame, firsts: DataFrame) -> DataFrame:
    """``hash`` of the distinct lines that are one word away from an earlier line."""
    shared = (index.select("hash", F.explode("halves.half").alias("half"))
              .groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high"))
    partnered = (index.select("words", "n", "hash", F.inline("halves"))
                 .join(_held(shared.select("half"), "halves"), "half", "left_semi"))
    many = F.when(F.col("n") > TEXT_WORDS + 1, _hashes_without_one("words"))
    variants = stored(partnered.select("*", once(many).alias("many")).withColumn("gap", F.explode(F.sequence("low", "high")))
                      .select(F.coalesce(F.get("many", F.col("gap") - 1), F.xxhash64(_without("words", F.col("n")))).alias("key"),
                              "gap", "hash", "n"), "variants")

    # One word replaced: equal without the words at one place. All lines of such a group
    # are one word apart, so each is compared with the earliest alone.
    groups = variants.groupBy("key", "gap").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    replaced = variants.join(groups.select("key", "gap"), ["key", "gap"], "left_semi").distinct().join(firsts, "hash")
    earliest = replaced.groupBy("key", "gap").agg(F.min(F.struct("first", "hash"))["hash"].alias("early"))
    replaced = replaced.join(earliest, ["key", "gap"]).where("hash <> early").select(F.col("hash").alias("late"), "early", "gap")
    # One word more: without it, equal to a whole line. Either of the two may be the earlier.
    longer = (variants.where(F.col("n") > MIN_WORDS).join(firsts.select(F.col("hash").alias("key"), F.col("first").alias("whole")), "key")
              .distinct().join(firsts, "hash"))
    whole_first = F.col("whole") < F.col("first")
    inserted = longer.select(F.when(whole_first, F.col("hash")).otherwise(F.col("key")).alias("late"),
                             F.when(whole_first, F.col("key")).otherwise(F.col("hash")).alias("early"), "gap")

    pairs = stored(replaced.union(inserted).dropDuplicates(["late", "early"]), "pairs")
    discard(variants)
    wanted = pairs.select(F.explode(F.array("late", "early")).alias("hash")).distinct()
    texts = index.select("hash", "words").join(_held(wanted, "wanted"), "hash", "left_semi").groupBy("hash").agg(F.min("words").alias("words"))
    late, early = (texts.select(F.col("hash").alias(side), F.col("words").alias(f"{side}_words")) for side in ("late", "early"))
    without = {side: _without(f"{side}_words", _word_count(F.col(f"{side}_words"))) for side in ("late", "early")}
    return (pairs.join(late, "late").join(early, "early")
            .where((without["late"] == without["early"]) | (without["late"] == F.col("early_words"))
                   | (without["early"] == F.col("late_words"))).select(F.col("late").alias("hash")).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, line``: what in ``docs(doc_id, text)`` repeats earlier lines.

    ``line`` counts from 0 and includes blank lines, which never repeat anything. Null
    ids sort first. Rows that repeat a document, id and text, count as one document.
    """
    index = stored(_lines(docs).withColumn("halves", _halves()), "lines")
    firsts = index.groupBy("hash").agg(F.min("at").alias("first"))
    near = _near_repeats(index, firsts).withColumn("near", F.lit(True))
    found = stored(index.select("hash", "at").join(firsts.join(near, "hash", "left"), "hash")
                   .where(F.col("near").isNotNull() | ~F.col("at").eqNullSafe(F.col("first")))
                   .select("at.*").distinct(), "repeated-lines")
    discard(index)
    return found


def _removed_by_document(docs: DataFrame) -> DataFrame:
    return (repeated_lines(docs).groupBy(F.col("doc_id").alias("removed_id"), F.col("text_key").alias("removed_key"))
            .agg(F.array_sort(F.collect_list("line")).alias("removed")))


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("removed_id")) & (F.col("text_key") == F.col("removed_key"))


def line_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed`` for each row of ``docs(doc_id, text)``.

    ``removed`` lists the lines, counted from 0, that repeat earlier ones. A null text has no lines.
    """
    lines = F.coalesce("removed", F.array().cast("array<int>"))
    counted = docs.select("doc_id", text_key().alias("text_key"), F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    return (counted.join(_removed_by_document(docs), _same_document(), "left")
            .select("doc_id", "n_lines", F.size(lines).alias("n_removed"), lines.alias("removed")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text`` and all else unchanged.

    A document that loses every line goes; one that had no line to begin with stays.
    """
    kept = F.filter(F.split("row.text", "\n"), lambda _, line: ~F.array_contains("removed", line))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    return (rows.join(_removed_by_document(docs), _same_document(), "left")
            .select("row", "removed", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("kept"))
            .where("removed IS NULL OR trim(kept) <> ''")
            .select(*(F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)))
