"""Quality rules against brute force, and the quality model on texts made up for the test."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from windfleet.llm.quality_model import fit_quality, score_quality
from windfleet.llm.quality_rules import binomial_tail, certified_levels, quality_rules, text_measures

WORD = re.compile("[^\x20\x09-\x0d]+")
TEXTS = [
    None,
    "",
    " \n\x0b ",
    "one",
    "a b c d e f g h",
    "a " * 9,
    "a b c d e f g h " * 3 + "x",
    "same line\nsame line\n\n \nsame line \nother",
    "p q r s t u v w x # p q r s t u v w y z p q r s t u v w",
    "é|ü $5 <b> ##\tword\rnext\x0cpage",
    "x y " + "long tale of words that never ends " * 2000,
]


def _measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in text_measures(docs, ["doc_id"]).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(TEXTS)}


def test_binomial_tail_is_exact(spark):
    cases = [(500, 3, 0.02), (50, 0, 0.02), (2000, 30, 0.02), (10, 9, 0.5), (0, 0, 0.1)]
    for n, k, p in cases:
        got = spark.range(1).select(binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p)).first()[0]
        want = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)) if k < n * p else 1.0
        assert math.isclose(got, want, rel_tol=1e-9)


def test_strata_without_enough_labels_reject_nothing(spark):
    row = ["CASE WHEN id % 10 = 0 THEN 5 ELSE 0 END AS severity", "id % 10 <> 0 AS good"]
    many, few = spark.range(3000).selectExpr("'a' AS stratum", *row), spark.range(60).selectExpr("'b' AS stratum", *row)
    assert {r.stratum: r.level for r in certified_levels(many.union(few), 0.02, 0.05).collect()} == {"a": 5}


def _labelled(spark, n=400):
    words = [f"word{i % 37} text{i % 11}" for i in range(60)]
    rows = [(i, " ".join(words[i % 20 :]) if i % 3 else " ".join(w.upper() + "!! $$$" for w in words[i % 20 :]), "en") for i in range(n)]
    labels = [(i, int(i % 3 > 0)) for i in range(n)] + [(0, None), (n + 5, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_keep_good_and_handle_odd_rows(spark):
    docs, labels = _labelled(spark, 1500)
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "en"), (None, "a b", None)], docs.schema)
    got = quality_rules(docs.union(odd), labels).toPandas()
    assert len(got) == 1503 and not got[got.n_words < 20].kept.any()
    counted = got[~got.base_failed]
    assert (counted.kept == (counted.doc_id % 3 > 0)).all()
    assert quality_rules(docs.where("false"), labels).count() == 0


def test_quality_model_on_held_out_texts(spark):
    docs, labels = _labelled(spark)
    model = fit_quality(docs.where("doc_id % 2 = 0"), labels)
    scored = score_quality(docs.where("doc_id % 2 = 1"), model).toPandas()
    assert ((scored.quality_score >= 0.5) == (scored.doc_id % 3 > 0)).all()
    odd = spark.createDataFrame([(None, None, 0.5), (1, "", 0.5)], "doc_id long, text string, quality_score double")
    assert score_quality(odd, model).where("quality_score between 0 and 1").count() == 2
    assert score_quality(odd, fit_quality(docs.where("false"), labels)).where("quality_score = 0.5").count() == 2
