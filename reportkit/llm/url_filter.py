"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and the beginning of a path. The
keys of a URL are its host's suffixes, each with the beginnings of its path. A
blocked Bloom filter of the rules' keys, one 64-bit word per key, turns most keys
away; an exact join with the rules removes its false positives. The longest
rule that fits decides; of two verdicts on one key, ``block`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.decontamination import CAPITALS, SMALL
from reportkit.llm.storage import table

BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MOST_WORDS = 1 << 20  # 8 MB; a longer list only lets more keys through to the join
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key within its word."""
    h = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS_PER_KEY)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, p) for p in places])


def bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row: the words of the filter over column ``key``."""
    used = keys.groupBy(_word("key", words).alias("id")).agg(F.bit_or(_bits("key")).alias("bits"))
    every = keys.sparkSession.range(words).join(used, "id", "left")
    filled = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(filled["bits"].alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, host, path, the rule that decides and its verdict.

    ``rules`` has ``verdict``, ``host`` and ``path``. Without a fitting rule, as for null or
    malformed URLs, ``rule`` is null and the verdict is ``default``. Repeated rows are each judged.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("_size"), "verdict")
    words = min(MOST_WORDS, 1 << max(0, (listed.count() // KEYS_PER_WORD).bit_length()))
    sizes = listed.agg(F.collect_set("_size").alias("sizes"))
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    beginnings = F.transform(F.filter(F.col("_sizes"), lambda n: n <= F.length("path")),
                             lambda n: F.substring(F.col("path"), F.lit(1), n))
    # The null key stands for the page itself, so that pages without a rule remain.
    keys = parts.withColumn("_sizes", sizes.scalar()).select(
        *parts.columns, F.explode(F.concat(F.array(F.lit(None).cast("string")), F.flatten(F.transform(
            suffixes, lambda s: F.transform(beginnings, lambda b: F.concat(s, b)))))).alias("key"))
    word = F.get(bloom_filter(listed, words).scalar(), _word(F.col("key"), words))
    possible = keys.where(F.col("key").isNull() | (word.bitwiseAND(_bits("key")) == _bits("key")))
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("key"), "verdict", "key")))
    judged = possible.join(listed.drop("_size").distinct(), "key", "left").groupBy(*parts.columns).agg(
        best.alias("_best"), F.count_if(F.col("key").isNull()).alias("_rows"))
    return judged.withColumn("_row", F.explode(F.sequence(F.lit(1), "_rows"))).select(
        *parts.columns, F.col("_best.key").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by ``RULES``."""
    rules = spark.createDataFrame([*RULES], "verdict string, host string, path string")
    return judge_urls(table(spark, folder, "pages"), rules)
