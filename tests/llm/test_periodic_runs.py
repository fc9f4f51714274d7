"""Runs of repeated words against a search of every period, over texts made up for the test."""

import random
from hashlib import sha256

import pytest

from windfleet.llm.periodic_runs import periodic_runs, run_digests


def _runs(words: list[str], least: int, power: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // power + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, power * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _collapsed(words: list[str], found) -> str:
    drop = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "la " * 23, "la " * 24, "la\x0b" * 500]
    for k in range(120):  # few different words, so that runs overlap, nest and touch
        block = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        texts.append(" ".join((block * 12)[: rng.randint(0, 90)] + [rng.choice("abc") for _ in range(30)] + block * rng.randint(0, 6)))
    fibonacci = ["b", "a"]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts.append("  ".join(fibonacci[-1]))
    texts.append(" ".join([f"É{i}" for i in range(4000)] * 3 + ["end"]))
    texts.append("x" * 1_200_000 + " no repeats here")  # longer than one chunk of text
    return texts


@pytest.mark.parametrize("least, power", [(24, 3), (4, 2), (10, 4)])
def test_runs_match_a_search_of_every_period(spark, least, power):
    texts = [t if t is None or len(t) < 2000 or power == 3 else t[:2000] for t in _texts()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs.repartition(3), least, power).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _runs(words, least, power) if len(words) < 5000 else [(0, 12000, 4000)]
        assert [tuple(r) for r in got[i].runs] == want, (i, text[:200])
        assert (got[i].n_words, got[i].collapsed) == (len(words), _collapsed(words, want))


def test_digests_name_the_run_that_repeats_most(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 14 + ["y"] + ["f g"] * 14)
    docs = spark.createDataFrame([(1, text), (None, "none"), (3, None)], "doc_id long, text string")
    one, two, three = run_digests(periodic_runs(docs)).collect()
    assert tuple(one)[:6] == (1, 3, 28, 28, 2, 14_000)
    assert one.runs_sha256 == sha256(b"0,27,3\n28,28,2\n57,28,2\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"a b c x d e y f g").hexdigest()
    empty = sha256(b"").hexdigest()
    assert tuple(two) == (None, 0, None, None, None, None, empty, sha256(b"none").hexdigest())
    assert tuple(three) == (3, 0, None, None, None, None, empty, empty)


def test_runs_of_an_empty_table(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
