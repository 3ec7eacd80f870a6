"""Licence notices in texts, found by patience alignment with known wordings.

Words that occur once in both the passage and the wording are anchors.  The longest run of anchors
that keeps its order in both is taken, and the gaps between them are aligned in the same way.  The
share of the wording's words that find a partner tells how much of it is there, whatever was
inserted, left out or changed.  The words that tell licences apart must all be there, and of the
wordings that fit a passage the best aligned one is reported.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.tiling import rolling_hashes
from tidewell.llm.words import Vocabulary

#: The parts of Creative Commons licences, as they are written out.
_PARTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
}


def _creative_commons() -> dict[str, list[str]]:
    found = {}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        titles = ["-".join(parts) for parts in itertools.product(*(_PARTS[part] for part in code.split("-")))]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            full = [f"This work is licensed under a Creative Commons {title} {version} International License" for title in titles]
            terms = (
                "By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this "
                f"Creative Commons {titles[0]} {version} International Public License"
            )
            found[f"CC-{code}-{version}"] = [f"Licensed under CC {code} {version}", *full, terms]
    return found


def _gnu() -> dict[str, list[str]]:
    found = {}
    for short, title, version in (
        ("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"),
    ):
        found[f"{short}-{version}" if "." in version else f"{short}-{version}.0"] = [
            f"This work is licensed under the GNU {title} Public License, version {version}",
            f"This work is licensed under the GNU {title} Public License v{version}",
            f"Licensed under the {short} version {version}",
            f"Licensed under the {short} v{version}",
            f"Licensed under the {short}v{version}",
            "This program is free software; you can redistribute it and/or modify it under the terms of the "
            f"GNU {title} Public License as published by the Free Software Foundation; either version {version} "
            "of the License, or (at your option) any later version",
            f"GNU {title} Public License Version {version}, Copyright (C) Free Software Foundation, Inc. Everyone is "
            "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed",
        ]
    return found


def _mozilla(version: str) -> list[str]:
    return [
        f"Licensed under the Mozilla Public License, version {version}",
        f"Licensed under the MPL {version}",
        f"The contents of this file are subject to the Mozilla Public License Version {version} (the License); you may "
        "not use this file except in compliance with the License",
    ]


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)

#: Common wordings of licence notices, by SPDX identifier: short notices, the headers of source
#: files, and short licences or the opening of long ones.
WORDINGS = {
    **{
        f"Apache-{version}": [f"Licensed under the Apache License, {v}{version}" for v in ("Version ", "v")]
        for version in ("1.0", "1.1")
    },
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, v2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 Terms and conditions for use, reproduction, and distribution",
    ],
    "MPL-1.0": _mozilla("1.0"),
    "MPL-1.1": _mozilla("1.1"),
    "MPL-2.0": [
        *_mozilla("2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0 Definitions Contributor means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software",
    ],
    "EPL-1.0": "Made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": [f"Made available under the terms of the Eclipse Public License {v}2.0" for v in ("v", "v. ")],
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "ISC": ["Released under the ISC License", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": _ISC,
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions",
    "Unlicense": [
        "Released under the Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Creative Commons Legal Code CC0 1.0 Universal Creative Commons Corporation is not a law firm and does not provide "
        "legal services",
    ],
    "MIT": "Released under the MIT License",
    **_gnu(),
    **{
        f"GFDL-{version}": "Permission is granted to copy, distribute and/or modify this document under the terms of the "
        f"GNU Free Documentation License, Version {version} or any later version published by the Free Software Foundation"
        for version in ("1.1", "1.2", "1.3")
    },
    **_creative_commons(),
    "BSD": ["Released under the BSD License", _BSD],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", _BSD_2],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", f"{_BSD_2} {_BSD_NAMES}"],
    "BSD-4-Clause": f"{_BSD_2} {_BSD_ADVERTISING} {_BSD_NAMES}",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files, to deal in the Software without restriction",
    "Proprietary": "All rights reserved",
}

#: Names of licences.  Those in a wording must be in the passage.
NAMES = (
    "apache mit gnu gpl lgpl agpl gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3 cc cc0 creative mozilla mpl bsd isc "
    "unlicense eclipse boost library"
)
#: Words that tell the variants of a licence apart.  Those in a wording must be in the passage, and
#: no others among them.
VARIANTS = (
    "1 2 3 4 5 v1 v2 v3 v4 v5 lesser affero nc sa nd noncommercial non sharealike alike "
    "noderivatives noderivs derivative derivatives documentation"
)

#: So many words in a row are known as part of a wording however far the rest of it is.  Fewer, such
#: as "this work is licensed under the", open many notices.
RUN_WORDS = 7

FOUND = "doc_id long, license string, coverage double, first_word int, last_word int"


def align(text: np.ndarray, wording: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of equal words (place in the text, place in the wording), ascending in both."""
    pairs, gaps = [], [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        counts = Counter(text[a:a_end].tolist()), Counter(wording[b:b_end].tolist())
        places = {w: b + i for i, w in enumerate(wording[b:b_end].tolist()) if counts[1][w] == counts[0][w] == 1}
        anchors = [(a + i, places[w]) for i, w in enumerate(text[a:a_end].tolist()) if w in places]
        run = _ascending(anchors)
        if run:
            pairs += run
            corners = [(a - 1, b - 1), *run, (a_end, b_end)]
            for (x, y), (x_end, y_end) in zip(corners, corners[1:], strict=False):
                if x + 1 < x_end and y + 1 < y_end:
                    gaps.append((x + 1, x_end, y + 1, y_end))
    return sorted(pairs)


def _ascending(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that ascends in the second place too."""
    ends, at, before = [], [], []
    for i, (_, place) in enumerate(anchors):
        k = bisect.bisect_left(ends, place)
        before.append(at[k - 1] if k else -1)
        ends[k : k + 1], at[k : k + 1] = [place], [i]
    run, i = [], at[-1] if at else -1
    while i >= 0:
        run.append(anchors[i])
        i = before[i]
    return run[::-1]


class Wordings:
    """The wordings as numbers, with how often each word occurs in each."""

    def __init__(self, wordings: dict[str, str | list[str]]):
        every = [(name, text) for name, texts in wordings.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in every]
        self.vocabulary = Vocabulary([*(text for _, text in every), NAMES, VARIANTS])
        self.words = [self.vocabulary.read(text) for _, text in every]
        size, self.zero = len(self.vocabulary.numbers), self.vocabulary.numbers.get(b"0")
        self.counts = np.array([np.bincount(w, minlength=size) for w in self.words])
        self.sizes = np.array([len(w) for w in self.words])
        self.variants = np.zeros(size + 1, bool)  # the last stands for all unknown words
        self.variants[self.vocabulary.read(VARIANTS)] = True
        telling = self.variants.copy()
        telling[self.vocabulary.read(NAMES)] = True
        self.telling = [np.flatnonzero(telling[w]).tolist() for w in self.words]

    def find(self, text: str | None, share: float) -> Iterator[tuple[str, float, int, int]]:
        """Passages that hold ``share`` of a wording: name, coverage, first and last word.

        Of wordings that claim the same words, the one with the most words there and the fewest
        missing is reported.
        """
        words = self.vocabulary.read(text)
        there = np.bincount(words[words >= 0], minlength=self.counts.shape[1])
        most = np.minimum(self.counts, there).sum(axis=1)
        fits = [(k, pairs) for k in np.flatnonzero(most >= share * self.sizes) for pairs in self._passages(words, k, share)]
        fits.sort(key=lambda fit: len(self.words[fit[0]]) - 2 * len(fit[1]))
        taken = set()
        for k, pairs in fits:
            places = {j: i for i, j in pairs}
            if taken.isdisjoint([places[j] for j in self.telling[k]] or places.values()):
                taken.update(places.values())
                yield self.names[k], len(pairs) / len(self.words[k]), pairs[0][0], pairs[-1][0]

    def _passages(self, words: np.ndarray, k: int, share: float) -> Iterator[list[tuple[int, int]]]:
        """Alignments of wording ``k`` with one passage after the other.

        Single words count where no more is inserted than the wording is long.  Longer insertions
        are skipped: what is left are the runs of words that the text shares with the wording.
        """
        width, need = 2 * len(self.words[k]), share * self.sizes[k]
        found = list(self._search(words, np.arange(len(words)), k, need, width))
        yield from found
        if width < 4 * RUN_WORDS:
            return
        shared = np.isin(rolling_hashes(words, RUN_WORDS), rolling_hashes(self.words[k], RUN_WORDS))
        left = np.convolve(shared, np.ones(RUN_WORDS, int)) > 0 if shared.any() else np.zeros(len(words), bool)
        while True:
            for pairs in found:
                left[pairs[0][0] : pairs[-1][0] + 1] = False
            spots = np.flatnonzero(left)
            there = np.bincount(words[spots], minlength=self.counts.shape[1])
            if np.minimum(self.counts[k], there).sum() < need:
                return
            found = list(self._search(words, spots, k, need, width))
            yield from found
            if width >= len(spots):
                return
            width *= 2

    def _search(
        self, words: np.ndarray, spots: np.ndarray, k: int, need: float, width: int
    ) -> Iterator[list[tuple[int, int]]]:
        """Passages of at most ``width`` of the words at ``spots``."""
        wording, text, at = self.words[k], words[spots], 0
        own = np.append(self.counts[k] > 0, False)[text]
        sums = np.concatenate([[0], np.cumsum(own)])
        ends = np.minimum(np.arange(len(text)) + width, len(text))
        possible = own & (sums[ends] - sums[:-1] >= need)
        for word, times in Counter(wording[self.telling[k]].tolist()).items():
            sums = np.concatenate([[0], np.cumsum(text == word)])
            possible &= sums[ends] - sums[:-1] >= times
        starts = np.flatnonzero(possible)
        while (i := np.searchsorted(starts, at)) < len(starts):
            start = int(starts[i])
            aligned = align(text[start : start + width], wording)
            pairs = self._whole_numbers(k, [(int(spots[start + i]), j) for i, j in aligned])
            if len(pairs) >= need and self._same_licence(words, k, pairs):
                yield pairs
                at = int(np.searchsorted(spots, pairs[-1][0])) + 1
            else:
                at = start + 1

    def _whole_numbers(self, k: int, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``pairs`` without zeros that are not the end of the version before them."""
        own = set(pairs)
        return [(i, j) for i, j in pairs if self.words[k][j] != self.zero or (i - 1, j - 1) in own]

    def _same_licence(self, words: np.ndarray, k: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that tell licences apart are all there, without others among them."""
        places, telling = {j: i for i, j in pairs}, self.telling[k]
        if not telling:
            return True
        if not all(j in places for j in telling):
            return False
        passage = words[places[telling[0]] : places[telling[-1]] + 1]
        wording = self.words[k]
        return np.array_equal(passage[self.variants[passage]], wording[self.variants[wording]])


def license_notices(docs: DataFrame, wordings: dict[str, str | list[str]] = WORDINGS, share: float = 0.8) -> DataFrame:
    """Every notice in ``docs(doc_id, text)`` that holds ``share`` of a wording: :data:`FOUND`.

    Words are counted from 0, without regard to case and punctuation.  A text may hold several
    notices, or the same one again; NULL and empty texts hold none.
    """
    known = Wordings(wordings)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id.as_py(), *found)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for found in known.find(text.as_py(), share)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)


_NAMES = ["doc_id", "license", "coverage", "first_word", "last_word"]
_TYPES = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
