"""Quality rules of single documents, and removal of lines that a host repeats across documents.

Menus, notices and other boilerplate stand in many documents of a host. Lines are hashed
with their host, the distinct documents that hold each are counted, and lines above the
limits are cut. A document that loses most of its words that way has nothing of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.columns import once
from scorewright.llm.storage import broadcast_if_small, stored

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words that repeat are counted in windows of this many.
WINDOW = 8
#: A document fails with fewer words, or with a larger percentage of repeated ones.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: A line is boilerplate from this number and this share of its host's documents on.
LINE_DOCUMENTS, LINE_SHARE = 10, 0.001
#: A document is depleted when boilerplate leaves less than this share of its words.
LEAST_LEFT = 0.5


def _words(text: Column) -> Column:
    """The words between white space; a text without any has one empty word."""
    return F.split(F.btrim(text, F.lit(SPACES)), SPACE_RUN)


def _repeated_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the hashes of all windows in order."""
    placed = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def count(state: Column, place: Column) -> Column:
        new = F.least(F.lit(WINDOW), place - state["last"])
        return F.struct((state["words"] + new).alias("words"), place.alias("last"))

    # Equal windows are neighbours once sorted, so each is compared with the one before and after.
    later = F.slice(placed, 2, F.greatest(F.size(placed), F.lit(1)))
    pairs = F.zip_with(F.slice(placed, 1, F.size(later)), later, lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
    found = F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")), count, lambda state: state["words"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def _described(docs: DataFrame, host: str) -> DataFrame:
    """One row per document with its own figures and its hashed lines."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(F.col(host)).alias("host"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", once(F.filter(_words(F.col("text")), lambda word: word != "")))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    rows = rows.withColumn("n_words", F.size("words")).withColumn("hashes", once(hashes))
    windows = F.transform(F.sequence(F.lit(1), F.col("n_words") - WINDOW + 1), lambda at: F.xxhash64(F.slice("hashes", at, WINDOW)))
    rows = rows.withColumn("windows", once(F.when(F.col("n_words") > WINDOW, windows).otherwise(F.array().cast("array<long>"))))
    rows = rows.withColumn("lines", once(F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")))
    hashed = F.transform(F.split(F.lower("text"), "\n"), lambda line, at: F.struct(at.alias("line"), _words(line).alias("words")))
    hashed = F.transform(F.filter(hashed, lambda line: line["words"][0] != ""), lambda line: F.struct(
        line["line"].alias("line"), F.size(line["words"]).alias("words"), F.xxhash64("host", line["words"]).alias("key")))
    return rows.select(
        "row", "doc_id", "host", F.xxhash64("doc_id", "text").alias("document"), "n_words",
        F.length(F.array_join("words", "")).alias("word_chars"), F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"), hashed.alias("lines"))


def quality_report(docs: DataFrame, host: str = "source") -> DataFrame:
    """Figures and verdict for each row of ``docs(doc_id, text, <host>)``.

    * ``n_words, word_chars``: words between white space, and the characters in them;
    * ``n_symbols``: markup and currency signs;
    * ``n_dup_lines``: lines equal to an earlier line of the document;
    * ``n_repeat_words``: words in passages of ``WINDOW`` words that the document repeats;
    * ``base_failed``: too few words, or too many repeated ones;
    * ``boilerplate``: the lines, counted from 0, that its host repeats across documents;
    * ``kept``: not failed, and enough words are left without the boilerplate.

    A null text has no words. Null hosts are one host. Rows that repeat a document, id and
    text, count as one document. Lines differ neither by case nor by white space.
    """
    rows = stored(_described(docs, host), "described")
    lines = rows.select("row", "document", "host", F.inline("lines"))
    common = (lines.groupBy("host", "key").agg(F.count_distinct("document").alias("documents"))
              .where(F.col("documents") >= LINE_DOCUMENTS))
    hosts = rows.groupBy("host").agg(F.count_distinct("document").alias("of"))
    common = stored(common.join(hosts, "host").where(F.col("documents") >= LINE_SHARE * F.col("of")).select("key"), "common-lines")
    cut = (lines.join(broadcast_if_small(common), "key", "left_semi").groupBy("row")
           .agg(F.sum("words").alias("cut"), F.array_sort(F.collect_list("line")).alias("boilerplate")))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("cut", F.lit(0))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.drop("lines").join(cut, "row", "left").select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed"),
        (~failed & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate"), "document")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, without boilerplate lines in ``text`` and all else unchanged."""
    verdicts = (quality_report(docs, host).where("kept").select("document", "boilerplate").dropDuplicates(["document"]))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("document"))
    kept = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("boilerplate", at))
    return rows.join(verdicts, "document").select(*(
        F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
