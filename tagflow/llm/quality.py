"""Quality rules whose limits follow the corpus: quantile sketches per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.common import BLANK, read, stage
from tagflow.operators.lookup import small_side

MIN_WORDS = 50
SKETCH_K = 400
# How far beyond the upper quartile a measure may lie, in quartile distances, and the least distance counted.
REACH = 6.0
# Documents from which on a source has a range of its own, and how far that may widen the language's, in its reaches.
OWN_RANGE, WIDEN = 30, 0.5
MEASURES = {
    "word_length": ("word_chars / n_words", 0.4),
    "symbol_share": ("n_symbols / n_words", 0.03),
    "capital_share": ("n_capitals / word_chars", 0.03),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.05),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, from whole texts (null: empty).

    Words are runs of characters other than ASCII white space.  A word is
    repeated if it lies in a window of three words that the text holds twice
    or more."""
    text = F.coalesce("text", F.lit(""))
    d = docs.select("doc_id", "lang", "source", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = d.select(
        "doc_id", "lang", "source", lines.alias("lines"),
        F.array_remove(F.split("text", BLANK), "").alias("words"),
        F.length(F.regexp_replace("text", BLANK, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"))
    d = d.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    window = lambda i: F.struct(
        F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i"))
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")))
    d = d.withColumn("windows", F.sort_array(F.transform(F.coalesce(starts, F.array().cast("array<int>")), window)))
    again = lambda x, j: (
        F.coalesce(F.get("windows", j - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("windows", j + 1)["h"] == x["h"], F.lit(False)))
    d = d.withColumn("at", F.sort_array(F.transform(F.filter("windows", again), lambda x: x["i"])))
    covered = F.transform("at", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("at", j + 1) - p, F.lit(3))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return d.withColumn("n_repeat_words", repeated).drop("hashes", "windows", "at")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _limits(sketches: DataFrame, name: str) -> Column:
    """Lower and upper limit of a measure from its sketch, and their distance from the quartiles."""
    q = [F.kll_sketch_get_quantile_double(name, F.lit(p)) for p in (0.25, 0.75)]
    reach = REACH * F.greatest(q[1] - q[0], F.lit(MEASURES[name][1]))
    return F.struct((q[0] - reach).alias("low"), (q[1] + reach).alias("high"), reach.alias("reach"))


def _widened(name: str) -> Column:
    """The language's limits of a measure, moved towards the source's own where these lie further out."""
    own, wide = F.col(f"own_{name}"), F.col(f"all_{name}")
    room = F.when(F.col("n") >= OWN_RANGE, WIDEN * wide["reach"]).otherwise(0.0)
    return F.struct(F.least(wide["low"], F.greatest(own["low"], wide["low"] - room)).alias("low"),
                    F.greatest(wide["high"], F.least(own["high"], wide["high"] + room)).alias("high"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of each document with base_failed and kept.

    Documents that pass the base rules are measured against others of their
    language and source: for each measure a quantile sketch per language and
    source gives the usual range, and the sketches of a language's sources
    are merged into its range.  A document is rejected if a measure lies
    beyond the language's range by far.  A source with enough documents may
    widen that range, but only by a bounded amount, so that a source full of
    junk does not set its own limits.  A missing language or source counts as
    one of its own.  An empty text fails the base rules; repeated rows are each
    judged."""
    counts = text_counts(docs).withColumn("base_failed", base_failed())
    counts = stage(counts.withColumns({n: F.when(~F.col("base_failed"), F.expr(e)).cast("double")
                                       for n, (e, _) in MEASURES.items()}), "counts")
    usual = counts.where(~F.col("base_failed"))
    by_source = stage(usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(n, F.lit(SKETCH_K)).alias(n) for n in MEASURES)), "sketches")
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(n, F.lit(SKETCH_K)).alias(n) for n in MEASURES))
    own = by_source.select(F.col("lang").alias("l"), F.col("source").alias("s"), "n",
                           *(_limits(by_source, n).alias(f"own_{n}") for n in MEASURES))
    wide = by_lang.select(F.col("lang").alias("m"), *(_limits(by_lang, n).alias(f"all_{n}") for n in MEASURES))
    both = own.join(wide, F.col("l").eqNullSafe(F.col("m")))
    limits = stage(both.select("l", "s", *(_widened(n).alias(f"usual_{n}") for n in MEASURES)), "limits")
    judged = counts.join(small_side(limits), F.col("lang").eqNullSafe(F.col("l"))
                         & F.col("source").eqNullSafe(F.col("s")), "left")
    usual_value = F.lit(True)
    for n in MEASURES:
        usual_value &= F.col(n).between(F.col(f"usual_{n}.low"), F.col(f"usual_{n}.high"))
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual_value, F.lit(True)))
    return judged.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", kept.alias("kept"), *MEASURES)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the base rules and its corpus's own limits."""
    return judge_quality(read(spark, root, "documents")).drop("lang", "source")
