"""Judge page addresses by path rules and an exact filter of listed hosts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import read, stage

# Verdict and host/path of each rule.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
# A host is listed if one of its names holds one of these words.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "malware", "phishing", "pills", "porn", "poker", "spam", "tracker", "xxx")

HASHES = 7
BITS_PER_KEY = 10
# A larger list is looked up by a join: its filters would no longer fit beside every task.
FILTER_KEYS_LIMIT = 50_000_000


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the page's or a parent of it, and whose path starts the page's; else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


def _bloom(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """The filter of a level as one row: an array of 64-bit words."""
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
    every = keys.sparkSession.range(bits // 64).join(words, F.col("id") == F.col("word"), "left")
    placed = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(placed.alias("words")).select(F.col("words.bits").alias("words"))


class HostCascade:
    """Exact membership in a list, for all keys of a known universe, without a join.

    The first Bloom filter holds the listed keys; the next one the other keys
    that the first lets through; the next the listed keys that this lets
    through, and so on until a level lets none through.  A key belongs to the
    list if the first level to reject it is an even one.  Each level is about
    a hundredth of the one two before it."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both tables have a column key without nulls or repeats."""
        self.levels: list[tuple[DataFrame, int]] = []
        inside, outside = stage(listed, "listed"), stage(universe.join(listed, "key", "left_anti"), "unlisted")
        while n := inside.count():
            bits = 64 * (n * BITS_PER_KEY // 64 + 1)
            level = stage(_bloom(inside, len(self.levels), bits), "filter")
            self.levels.append((level, bits))
            let_through = outside.where(self._accepts(F.col("key"), len(self.levels) - 1))
            inside, outside = stage(let_through, "let-through"), inside

    def _accepts(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        return reduce(lambda a, b: a & b, (
            F.getbit(F.element_at(words.scalar(), (F.floor(at / 64) + 1).cast("int")), (at % 64).cast("int")) == 1
            for at in _positions(key, level, bits)))

    def contains(self, key: Column) -> Column:
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            verdict = F.when(self._accepts(key, level), verdict).otherwise(F.lit(level % 2 == 1))
        return verdict


def judge_urls(pages: DataFrame, listed: DataFrame | None = None,
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and listed (is the host on the list).

    The longest fitting rule decides; without one, listed hosts are blocked
    and all others allowed.  ``listed`` has hosts in a column key; by default
    it is every host of the pages whose name holds one of ``LISTED_WORDS``.
    A null address or one without :// has an empty host and path and is
    allowed.  Each row is judged by itself, so repeated rows get equal rows."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = stage(parts.select(F.col("host").alias("key")).distinct(), "hosts")
    if listed is None:
        listed = hosts.where(F.col("key").rlike(rf"(^|[.-])({'|'.join(LISTED_WORDS)})([.-]|$)"))
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct()
    if listed.count() > FILTER_KEYS_LIMIT:
        found = parts.join(listed.select(F.col("key").alias("host"), F.lit(True).alias("hit")), "host", "left")
        judged = found.withColumn("listed", F.coalesce("hit", F.lit(False)))
    else:
        judged = parts.withColumn("listed", HostCascade(hosts, listed).contains(F.col("host")))
    judged = judged.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("rule").isin([r for v, r in rules if v == "block"]), "block").when(
        F.col("rule").isNull() & F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(read(spark, root, "pages"))
