"""Source mix, languages, token lengths, packing, licences and the word-pair model on small texts made up for the test."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from windfleet.llm import packing
from windfleet.llm.language_id import fit_languages, identify_languages
from windfleet.llm.licenses import BSD, BSD_CLAUSES, find_licenses
from windfleet.llm.packing import best_fit, pack, token_pieces
from windfleet.llm.source_mix import mix_sources, schedule
from windfleet.llm.token_lengths import context_limits, token_lengths

ODD_TEXTS = [None, "", " \n", "It's we'll a'sb", "ΣΑΣ é ́a", "½ ²3 12ab34", "<|endoftext|> <|ENDOFTEXT|>", "日本語 👩‍👧", "a\x1cb c\x85d", "x&&& y", "w " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_schedule_stays_within_one_block_of_the_given_weights(spark):
    weights = {"a": 0.3, "tiny": 0.00001, **{f"s{i}": 0.69999 / 18 for i in range(18)}}
    given = spark.createDataFrame([*weights.items(), ("e", 0.0), (None, None)], "source string, weight double")
    blocks = spark.createDataFrame([(s, math.ceil(w * 5000) + 1) for s, w in weights.items()] + [("e", 5)], "source string, blocks long")
    slots = {r.slot: r.source for r in schedule(given, blocks, 200).collect()}
    assert len(slots) == sum(math.ceil(w * 5000) + 1 for w in weights.values()) and set(slots.values()) == set(weights)
    placed = Counter()
    for slot in range(5000):
        placed[slots[slot]] += 1
        assert all(abs(placed[s] - w * (slot + 1)) < 1 + 1e-9 for s, w in weights.items())


def test_mix_keeps_every_row_and_its_columns(spark):
    rows = [(i, "x" * (i % 50), None if i % 7 == 0 else "big" if i % 3 else "small", "own") for i in range(400)] + [(1, "x", "big", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot string").withColumnRenamed("mix_slot", "_origin")
    mixed = mix_sources(docs, block_chars=200, period=20)
    assert mixed.select(docs.columns).exceptAll(docs).count() == 0 and mixed.count() == 401
    assert mixed.where("mix_slot is null").count() == 0
    assert mixed.groupBy("mix_slot").agg({"source": "count"}).count() == mixed.select("source", "mix_block").distinct().count()
    only = mix_sources(docs, spark.createDataFrame([("big", 1.0)], "source string, weight double"))
    assert only.where("(mix_slot is null) = (source is null or source <> 'big')").count() == 401
    assert mix_sources(docs.where("false")).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house and this thing with that", "de": "das haus und ein ding mit der schule", "fr": "la maison et une chose avec les écoles"}
    rows = [(i, " ".join(w.split()[(i * k) % 7] for k in range(1, 30)), lang) for i in range(120) for lang, w in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 > 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model).toPandas()
    assert (found.lang == found.lang_pred).all() and found.lang_accepted.all()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "école")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred == "und", r.lang_accepted) for r in identify_languages(odd, model).collect()}
    assert {k: got[k] for k in (1, 2, 3)} == dict.fromkeys((1, 2, 3), (True, False)) and not got[None][0]
    nothing = fit_languages(docs.where("false"))
    assert identify_languages(odd, nothing).where("lang_pred = 'und' and lang_score = 0").count() == 4


def test_pieces_hold_the_tokenizer_s_ids(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    reference = Tokenizer.from_str(tokenizer)
    want = {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD_TEXTS)}
    packed = pack(token_pieces(docs, tokenizer, most=512), tokens=512).toPandas().sort_values(["doc_id", "piece"])
    got = {i: np.concatenate([np.frombuffer(x, "<u4") for x in g.ids]).tolist() for i, g in packed.groupby("doc_id")}
    assert got == want and packed.length.max() == 512
    for _, g in packed.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == (g.length.cumsum() - g.length).tolist() and g.length.sum() <= 512
    lengths = token_lengths(docs.selectExpr("doc_id % 2 AS source", "text"), tokenizer)
    for r in context_limits(lengths, "source").collect():
        own = [len(ids) - 1 for i, ids in want.items() if i % 2 == r.source]
        assert r.total_tokens == sum(own) and r.kept_tokens == sum(min(n, r.context_limit) for n in own)
        assert r.n_longer == sum(n > r.context_limit for n in own)


def test_pipeline_returns_the_tokens_of_its_sequences(spark, tokenizer):
    docs = spark.createDataFrame([(i, f"text {i}", "ab"[i % 2]) for i in range(9)], "doc_id long, text string, source string")
    got = corpus_pipeline.packed(spark, corpus_pipeline.mixed(spark, docs, ""), "").collect()
    want = {i: Tokenizer.from_str(tokenizer).encode(f"text {i}", add_special_tokens=False).ids + [0] for i in range(9)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, _ = best_fit(lengths, (100, 4, 9900))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and 0 < len(own) <= 4 and ((own**2).sum() <= 9900)


def test_best_fit_refuses_what_no_sequence_holds():
    with pytest.raises(ValueError):
        best_fit(np.array([101]), (100, 4, 10**6))


def test_sequences_follow_the_order_of_places(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = [(i * 37 % 400, 0, 10 + i % 7, i) for i in range(400)]
    got = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long, place long"), tokens=64).toPandas()
    places = got.groupby("sequence_id").place
    assert len(got) == 400 and places.mean().is_monotonic_increasing and (places.max() - places.min()).max() < 50


def test_license_notices_are_found_in_place(spark):
    notice = "Released under the\nMIT Licence, see below. Licensed under the Apache License, Version 2.0!"
    texts = [f"é start. {notice} more text", "the license of the house", None, "", "Licensed"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("license").collect()
    assert [(r.doc_id, r.license, texts[0][r.start : r.end]) for r in found] == [
        (0, "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        (0, "MIT", "Released under the\nMIT"),
    ]
    # "Licence" is no word of the template: 3 of its 4 word pairs, and 3 in the passage.
    assert [r.dice for r in found] == [1, 6 / 7] and all(r.passage == texts[0][r.start : r.end] for r in found)


def test_license_notices_of_near_neighbours_get_their_own_name(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    kinds = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
    texts = {name: "This program is free software; " + gnu.format(*kind) for name, kind in kinds.items()}
    texts["BSD-2-Clause"] = f"{BSD}:\n1. {BSD_CLAUSES}\n\nTHIS SOFTWARE IS PROVIDED BY THE AUTHOR"
    texts["BSD-3-Clause"] = (
        f"{BSD}:\n1. {BSD_CLAUSES}\n3. Neither the name of the company nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.\nTHIS SOFTWARE IS PROVIDED BY"
    )
    found = find_licenses(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_license_versions_and_terms_are_not_mixed_up(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND-3.0",
        "Text: CC BY-NC-SA 4.0, photos by others": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "This work is licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " version 2 as published by the Free Software Foundation.": "GPL-2.0",
        "Licensed under the Apache License, Version 7.5": None,
        "This work is licensed under a Creative Commons Attribution 9.0 International License.": None,
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, name in enumerate(texts.values()) if name]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
