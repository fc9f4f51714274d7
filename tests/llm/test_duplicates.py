"""Exact and near duplicates against brute force over small texts made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from corpus_pipeline import without_near_copies
from windfleet.llm import near_duplicates as near
from windfleet.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, kept string, digest int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _base(seed: int, words: int) -> list[str]:
    return [f"w{(seed * 7919 + i * 104729) % 9973}" for i in range(words)]


def _texts() -> list[tuple[int, str | None]]:
    rows = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "One  TWO"), (905, "one two three")]
    for k in range(12):  # a chain: each text differs from the next in one more word
        text = _base(1, 120)
        for j in range(k):
            text[j * 9] = f"changed{j}"
        rows.append((100 - k, " ".join(text)))
    rows += [(200 + k, " ".join(_base(2, 60) + [f"tail{k}"] * 1)) for k in range(6)]
    rows += [(300 + k, "  ".join(_base(3, 40)).upper() if k % 2 else " ".join(_base(3, 40))) for k in range(5)]
    rows += [(400 + k, " ".join(_base(10 + k, 50))) for k in range(5)]
    rows.append((500, "é" * 10 + " " + " ".join(_base(99, 30_000))))
    return rows


def _shingles(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def _components(rows, percent=85) -> dict[int, int]:
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_SETS", block)
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    want = _components(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(_shingles(t)) for i, t in rows}
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def test_near_copies_linked_only_through_others_and_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 3)
    monkeypatch.setattr(near, "ANCHORS", 1)
    monkeypatch.setattr(near, "COPIES_PER_TASK", 2)
    dice = random.Random(4)
    texts = [_base(8, 120)]
    while len(texts) < 60:  # each text changes one word of an earlier one, or two words, which is too much for a link
        text = list(dice.choice(texts))
        for _ in range(dice.choice([1, 1, 1, 2])):
            text[dice.randrange(5, 115)] = f"changed{len(texts)}"
        texts.append(text)
    ids = dice.sample(range(1000), 66)
    rows = [(i, " ".join(t)) for i, t in zip(ids, texts + texts[:6], strict=True)]
    want = _components(rows)
    assert 3 < len(set(want.values())) < 40
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_pipeline_drops_near_copies_from_80_percent(spark):
    text = _base(7, 104)  # 100 runs of five words
    rows = [(1, " ".join(text)), (2, " ".join(text[:45] + ["other"] + text[46:] + [f"more{i}" for i in range(12)]))]
    a, b = (_shingles(t) for _, t in rows)
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    assert [r.doc_id for r in without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()] == [1]
    assert all((1 - (p / 100) ** near.band_rows(p)) ** near.BANDS < 1e-5 for p in (80, 85, 90))


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(_base(5, 30))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, None, True), (7, 3, False), (7, 3, False), (3, 3, True)], key=str)
    assert near.near_duplicates(docs.where("doc_id = 99")).count() == 0


def test_exact_duplicates_match_brute_force(spark):
    rows = _texts() + [(950, "a b"), (940, "ab"), (951, "ab "), (941, "a\x0bb")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {}
    for content, members in groups.items():
        keep = min(members)[1]
        want |= {i: (keep, len(members), i == keep, sha256(content.encode()).hexdigest()) for _, i in members}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, salts=3).collect()}
    assert got == want


def test_exact_duplicates_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b b"), (5, "bb")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, None, 2, True), (None, None, 2, True), (None, 5, 2, False), (5, 5, 2, True)], key=str)
    assert exact_duplicates(docs.where("doc_id = 99")).count() == 0
