"""Collocations against counting every phrase, over texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from windfleet.llm import collocations as mining

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _docs(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), (" .,;\n", "en"), ("lone", "xx")]
    for _ in range(160):
        words = [rng.choice(["of", "the", "and", "Él", "x y", f"w{rng.randint(0, 40)}"]) for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(["New York city", "in spite of the", "red herring", "a\tb  c d e"]))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words)
        rows.append((text, rng.choice(["en", "de", None])))
    rows += [("burst phrase only here " * 40, "de")]
    return rows


def _brute(rows, least, longest, first):
    n, f = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    known = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    out = []
    for (lang, words), a in known.items():
        cuts = [(2_000_000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(
            o == lang and len(w) > len(words) and 100 * b >= 80 * a and any(w[i : i + len(words)] == words for i in range(len(w)))
            for (o, w), b in known.items()
        )
        if not inside:
            out.append((lang, -score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= first:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return result


@pytest.mark.parametrize("sampled, filter_words, first", [(1 / 16, 22, 2000), (0.5, 22, 7), (0.0, 1, 2000)])
def test_collocations_match_counting_every_phrase(spark, monkeypatch, sampled, filter_words, first):
    monkeypatch.setattr(mining, "SAMPLED", sampled)  # without a sample, every frequent phrase is a failure of the border
    monkeypatch.setattr(mining, "CHUNK_BYTES", 2000)
    rows = _docs(3)
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, phrase int").repartition(4)
    got = sorted(tuple(r) for r in mining.collocations(docs, least=12, first=first).collect())
    want = sorted(_brute(rows, 12, 4, first))
    assert len(want) > 20 and {g for g, *_ in want} >= {"en", "de", "und"}
    assert got == want


def test_collocations_of_few_rows(spark):
    docs = spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")
    assert mining.collocations(docs).count() == 0
    assert mining.collocations(docs.where("lang = 'none'")).count() == 0
    assert mining.collocations(docs, least=1).collect() == [("en", 1, "a b", 1, 1, 1, 2, 1_000_000)]


def test_filter_holds_every_key(spark):
    keys = spark.range(0, 100_000).selectExpr("xxhash64(id) as key")
    found = mining.KeyFilter.of(keys)
    held = found.holds(keys.toArrow().column("key").to_numpy().view("uint64"))
    others = spark.range(100_000, 200_000).selectExpr("xxhash64(id) as key").toArrow().column("key").to_numpy().view("uint64")
    assert held.all() and found.holds(others).mean() < 0.05
