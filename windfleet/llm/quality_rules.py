"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every document gets a severity: the highest level at which one of its measures passes that
level's cutoff. Labelled documents, which had no part in choosing measures or cutoffs, then
test every level in every stratum: a level is certified if, by the exact binomial tail, a
filter that rejects more than ``limit`` of the stratum's good documents would have rejected
as few of the labelled ones with a probability of at most ``risk`` divided by the number of
tests made. Of the certified levels, the one that tells bad from good best is used. A
stratum without a certified level (too few labels) rejects nothing beyond the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.llm.tables import stored

SPACES = "[ \t-\r]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Cutoffs by level, mild levels first: a document passes level k if a measure exceeds its k-th value.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.4, 0.8, 1.2, 1.6],
    "repeated_lines": [0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9],
    "repeated_words": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.5],
    "chars_per_word": [10, 12, 14, 17, 20, 30, 50],
}


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def text_words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES + "+"))


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(1 + step), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _covered(keys: Column) -> Column:
    """Number of words in windows whose key occurs twice or more."""
    pairs = F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))

    def repeated(s: Column) -> Column:
        same = lambda p, j: F.coalesce(F.get(s, j)["key"] == p["key"], F.lit(False))
        return F.transform(s, lambda p, j: F.when(same(p, j - 1) | same(p, j + 1), p["at"]))

    places = F.sort_array(F.array_compact(let(F.sort_array(pairs), repeated)))
    gaps = let(places, lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(WINDOW)))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text, the first included."""

    def count(hashes: Column) -> Column:
        last = F.size(hashes) - (WINDOW - 1)
        keys = let(_joined(hashes, 1), lambda two: let(_joined(two, 2), lambda four: _joined(four, 4)))
        return let(
            F.slice(keys, F.lit(1), last),
            lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(_covered(k)),
        )

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the counts that the rules use, over each whole ``text``.

    A null text counts as empty: all its counts are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(*keep, text.alias("_text"), text_words(text).alias("_words"))
    cut = cut.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""))
    text = F.col("_text")
    return cut.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )


def severity() -> Column:
    """The highest level that one of the measures passes; 0 if none does."""
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    values = {
        "symbols_per_word": per_word("n_symbols"),
        "exclamations_per_word": per_word("n_exclamations"),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": per_word("n_repeat_words"),
        "chars_per_word": per_word("word_chars"),
    }
    passed = [sum((values[name] > cut).cast("int") for cut in cuts) for name, cuts in CUTOFFS.items()]
    return F.greatest(*passed)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact up to rounding; 1 where k is not below the mean."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("log_term"), F.lit(1.0).alias("sum"))

    def step(acc: Column, j: Column) -> Column:
        ratio = (n - j + 1) * p / (j * (1 - p))
        return F.struct((acc["log_term"] + F.log(ratio)).alias("log_term"), (1 + acc["sum"] / ratio).alias("sum"))

    terms = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda j: j > 0)
    tail = F.aggregate(terms, start, step, lambda acc: F.exp(acc["log_term"]) * acc["sum"])
    return F.when(k < n * p, F.least(tail, F.lit(1.0))).otherwise(1.0)


def certified_levels(graded: DataFrame, limit: float, risk: float) -> DataFrame:
    """``(stratum, level)``: the level in use for each stratum of ``graded(stratum, severity, good)``."""
    levels = len(next(iter(CUTOFFS.values())))
    at_level = lambda good: [
        F.count(F.when((F.col("severity") >= level) & (F.col("good") == good), 1)).alias(f"{'good' if good else 'bad'}_{level}")
        for level in range(1, levels + 1)
    ]
    counts = graded.groupBy("stratum").agg(
        F.count(F.when(F.col("good"), 1)).alias("n_good"), F.count(F.when(~F.col("good"), 1)).alias("n_bad"), *at_level(True), *at_level(False)
    )
    tests = counts.agg((F.count("*") * levels).alias("tests"))
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("level"), F.col(f"good_{k}").alias("lost"), F.col(f"bad_{k}").alias("caught"))
            for k in range(1, levels + 1)
        ]
    )
    each = counts.select("stratum", "n_good", "n_bad", F.inline(rows)).join(F.broadcast(tests))
    sure = each.where(binomial_tail(F.col("n_good"), F.col("lost"), limit) <= risk / F.col("tests"))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.col("n_good")
    return sure.groupBy("stratum").agg(F.max_by("level", F.struct(gain, "level")).alias("level"))


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text, <stratum>)``.

    ``base_failed``: under 20 words, or over 30 % of the words repeat. ``kept``: not failed,
    and below the level certified for the row's stratum by ``labels(doc_id, quality)``,
    where 1 is good and 0 bad; null and other labels are ignored, and an id labelled twice
    counts once, by its worst label. Rows with a null stratum form a stratum. With the
    probability 1 - ``risk``, no stratum loses more than ``limit`` of its good documents to
    the certified levels.
    """
    rows = docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum"))
    measured = text_measures(rows, ["doc_id", "stratum"]).withColumn("severity", severity())
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "measures")
    worst = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    graded = measured.join(worst, "doc_id").where("not base_failed")
    levels = certified_levels(graded, limit, risk).withColumnRenamed("stratum", "_stratum")
    result = measured.join(levels, measured["stratum"].eqNullSafe(levels["_stratum"]), "left").drop("_stratum")
    return result.withColumn("kept", ~F.col("base_failed") & (F.col("severity") < F.coalesce("level", F.lit(1 << 30))))
