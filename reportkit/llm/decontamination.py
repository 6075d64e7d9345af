"""Finding benchmark passages in training text.

An item's windows of ``WINDOW`` consecutive words are matched exactly. As a set
join with containment 1, one necessary word of each window is enough to find its
candidates: the one that is rarest in the corpus. A document word that equals it
fixes where the window would have to begin; it must fit between the document's
ends, and its words must then be equal one by one.

Everything runs as DataFrame expressions. The windows are broadcast in blocks of
bounded size, each against all documents, so a benchmark of any size fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.storage import row_key, table, with_row_key
from reportkit.operators.reuse import stored

WINDOW = 10
WINDOWS_AT_ONCE = 100_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ASCII digits, lower-cased ASCII letters and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of each item; an item of fewer words is one window, one of none has none."""
    items = benchmark.select("item_id", words_of("text").alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(
        starts, lambda at: F.slice("_words", at, window))).alias("window")).distinct()


def anchored(windows: DataFrame, doc_words: DataFrame) -> DataFrame:
    """Each window with the word of it that the corpus has least often, and the word's place."""
    words = windows.select(F.explode("window").alias("anchor")).distinct()
    seen = doc_words.select(F.explode("_words").alias("anchor")).join(F.broadcast(words), "anchor")
    counts = seen.groupBy("anchor").count()
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "anchor"))
    rarity = F.struct(F.coalesce("count", F.lit(0)), "anchor", "place")
    return placed.join(counts, "anchor", "left").groupBy("item_id", "window").agg(
        F.min(rarity).alias("_rarest")).select("item_id", "window", "_rarest.anchor", "_rarest.place")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, words hit, and the items found.

    Null texts have no words; rows that repeat are each returned; items without an id
    mark words but aren't listed.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    doc_words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            F.coalesce(words_of("text"), F.array().cast("array<string>")).alias("_words"))
    # An empty word in front stands for the document itself, so that those without a hit remain.
    slots = doc_words.select("doc_id", "text_hash", "_words", F.posexplode(
        F.concat(F.array(F.lit("")), "_words")).alias("_at", "anchor"))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        anchors = stored(anchored(part, doc_words), "benchmark-anchors")
        if block == 0:
            anchors = anchors.unionByName(docs.sparkSession.range(1).select(
                F.lit(None).cast(anchors.schema["item_id"].dataType).alias("item_id"),
                F.array().cast("array<string>").alias("window"), F.lit("").alias("anchor"), F.lit(0).alias("place")))
        begin, size = F.col("_at") - F.col("place"), F.size("window")
        fits = (begin >= 1) & (begin + size - 1 <= F.size("_words"))
        equal = F.slice("_words", F.greatest(begin, F.lit(1)), size) == F.col("window")
        same = (slots["anchor"] == anchors["anchor"]) & ((anchors["anchor"] == "") | (fits & equal))
        found.append(slots.join(F.broadcast(anchors), same).select(
            "doc_id", "text_hash", F.size("_words").cast("long").alias("n_words"), "item_id",
            F.when(size > 0, F.struct(begin.alias("begin"), (begin + size).alias("end"))).alias("span")))
    covered = F.aggregate(
        F.array_sort(F.collect_set("span")), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["begin"], done["reach"]))).alias("hit"),
            F.greatest(done["reach"], s["end"]).alias("reach")),
        lambda done: done["hit"].cast("long"))
    per_text = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash", "n_words").agg(
        covered.alias("n_hit"), F.collect_set("item_id").alias("items"), F.count_if(F.col("span").isNull()).alias("_rows"))
    return per_text.withColumn("_row", F.explode(F.sequence(F.lit(1), "_rows"))).drop("_rows", "_row")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with their columns; texts that are null or have no word stay."""
    hit = stored(benchmark_hits(docs, benchmark).where("n_hit > 0").select(*row_key()).distinct(), "contaminated")
    return with_row_key(docs).join(hit, ["_text", "_id"], "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
