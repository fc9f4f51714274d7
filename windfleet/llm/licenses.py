"""Find licence notices in texts by the Dice coefficient of their word pairs.

Texts and templates are normalised to lower-case words of letters and digits. A passage
matches a template if twice the word pairs they share is at least ``least`` times the pairs
of both. That bounds the size of a passage that can match, and the pairs it must share, so
most templates are ruled out for most places before any passage is compared.

Many notices differ in a version or a single term only. A passage that lacks one of a
template's version numbers or terms is therefore no match, however alike the rest is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfleet.llm.words import chunks, scramble, words
from windfleet.session import ship_package

GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
# Words that tell one licence of a family from the next, as version numbers do.
TERMS = {"sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs", "lesser", "library", "affero"}
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met"
)
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Usual notices and the openings of full licence texts, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    *((f"Apache-{version}", f"Licensed under the Apache License, Version {version}.") for version in ("1.0", "1.1", "2.0")),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
    ),
    *(
        (name, f"This {work} is licensed under the GNU {kind}General Public License, version {version}.")
        for name, kind, version in GNU
        for work in ("work", "program")
    ),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General"
            f" Public License as published by the Free Software Foundation, either version {version} of the License, or (at your"
            " option) any later version.",
        )
        for name, kind, version in GNU
    ),
    *(
        (
            name,
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General"
            f" Public License version {version} as published by the Free Software Foundation.",
        )
        for name, kind, version in GNU
    ),
    *(
        (name, f"GNU {kind}GENERAL PUBLIC LICENSE Version {version}, {day} Copyright (C) {day[-4:]} Free Software Foundation, Inc.")
        for (name, kind, version), day in zip(GNU, ("June 1991", "29 June 2007", "February 1999", "29 June 2007", "19 November 2007"), strict=True)
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    # The opening alone does not tell the two apart; their clauses do.
    ("BSD-2-Clause OR BSD-3-Clause", BSD),
    ("BSD-2-Clause", f"{BSD}: {BSD_CLAUSES} This software is provided by the copyright holders and contributors"),
    (
        "BSD-3-Clause",
        f"{BSD}: {BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *(
        (f"CC-{code}-{version}", notice)
        for code, title in CREATIVE_COMMONS.items()
        for version, edition in CREATIVE_COMMONS_VERSIONS.items()
        for notice in (
            f"CC {code} {version}",
            f"Licensed under CC {code} {version}.",
            # Before version 4.0 the term was NoDerivs.
            f"This work is licensed under a Creative Commons {title if version == '4.0' else title.replace('Derivatives', 'Derivs')}"
            f" {version} {edition} License.",
        )
    ),
]

_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[48:58], _PLAIN[97:123], _PLAIN[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_PLAIN[65:91] = np.arange(97, 123)


def _word_pairs(raw: np.ndarray, bounds: np.ndarray):
    """Hashes of neighbouring words, the text each is in (-1 across two texts), and the words."""
    w = words(_PLAIN[raw], bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(w.first))
    pairs = scramble(w.hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + w.hashes[1:])
    return pairs, np.where(text[:-1] == text[1:], text[:-1], -1), w


def _telling(text: bytes, w) -> set[int]:
    """Hashes of the version numbers and terms in a template; longer numbers are years."""
    plain = [text[a:b].decode().lower() for a, b in zip(w.begin, w.end, strict=True)]
    return {h for word, h in zip(plain, w.hashes.tolist(), strict=True) if word in TERMS or word.isdigit() and len(word) < 3}


def _passages(at: np.ndarray, pair: np.ndarray, template: Counter, least: float) -> Iterator[tuple[float, int, int]]:
    """Matching passages, best first, without overlaps: (Dice coefficient, first pair, last pair).

    ``at`` are the places of one text's pairs that the template has too, ``pair`` which they are.
    """
    size = sum(template.values())
    longest, needed = size * (2 - least) / least, size * least / (2 - least)
    if len(at) < needed:
        return
    near = np.searchsorted(at, at + longest) - np.arange(len(at))
    found = []
    for i in np.flatnonzero(near >= needed):
        left, shared = template.copy(), 0
        best = (0.0, 0, 0)
        for j in range(i, i + near[i]):
            if left[pair[j]] > 0:
                left[pair[j]] -= 1
                shared += 1
                best = max(best, (2 * shared / (size + int(at[j] - at[i]) + 1), int(at[i]), int(at[j])))
        if best[0] >= least:
            found.append(best)
    taken: list[tuple[int, int]] = []
    for dice, a, b in sorted(found, key=lambda m: (-m[0], m[1])):
        if all(b < x or a > y for x, y in taken):
            taken.append((a, b))
            yield dice, a, b


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """A row for each licence notice in the whole texts of ``docs(doc_id, text)``.

    Gives ``doc_id, license, dice``, and the passage: its characters from ``start`` up to
    ``end``, and ``passage`` itself. Where notices of several templates overlap, the one that
    shares most word pairs is returned, then the one that matches best: so a short opening that
    several licences have never hides the clauses that tell them apart. Null texts and texts without a notice give
    no row; templates of fewer than two words match nothing.
    """
    ship_package(docs.sparkSession)
    known = []
    for name, text in templates:
        data = text.encode()
        pairs, _, w = _word_pairs(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        known.append((name, Counter(pairs.tolist()), _telling(data, w)))
    every = np.unique(np.array([pair for _, own, _ in known for pair in own], dtype=np.uint64))
    holds = [np.isin(every, np.array(list(own), dtype=np.uint64)) for _, own, _ in known]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, raw, bounds in chunks(batch.column("text")):
                pairs, text, w = _word_pairs(raw, bounds)
                if not len(pairs) or not len(every):
                    continue
                place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
                hits = np.flatnonzero((every[place] == pairs) & (text >= 0))
                for hit in np.split(hits, np.flatnonzero(np.diff(text[hits])) + 1) if len(hits) else []:
                    i, own = int(text[hit[0]]), pairs[hit]
                    matches = []
                    for (name, template, telling), held in zip(known, holds, strict=True):
                        mine = held[place[hit]]
                        for dice, a, b in _passages(hit[mine], own[mine].tolist(), template, least):
                            if not telling.issubset(w.hashes[a : b + 2].tolist()):
                                continue
                            shared = round(dice * (template.total() + b - a + 1) / 2)
                            matches.append((-shared, -dice, a, b, name))
                    taken: list[tuple[int, int]] = []
                    for _, dice, a, b, name in sorted(matches):
                        if all(b < x or a > y for x, y in taken):
                            taken.append((a, b))
                            before = raw[bounds[i] : w.begin[a]].tobytes().decode("utf-8")
                            passage = raw[w.begin[a] : w.end[b + 1]].tobytes().decode("utf-8")
                            found.append((rows.start + i, name, -dice, len(before), len(before) + len(passage), passage))
            at, *columns = zip(*found, strict=True) if found else [()] * 6
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            arrays = [batch.column("doc_id").take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "license", "dice", "start", "end", "passage"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, license string, dice double, start long, end long, passage string")
