"""Search for license notices in texts.

Texts are read in windows that overlap by half, twice as long as the notices they
are searched for.  MinHash bands retrieve the notices that may stand in a window;
their number follows from the smallest similarity that a window with a notice can
have, so that a notice is missed with a probability of at most ``1 - sure``.  Each
one retrieved is checked by how many of its word shingles the window really holds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import FOLDED, U64, grams, mix, slices, split_words, whole

#: Notices by which works name their license, with the license's SPDX name.  Each holds what
#: tells its license from related ones in so many of its shingles that these don't match.
NOTICES = [
    ("AGPL-3.0", "terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License v. 2.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("GPL-2.0", "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License"),
    ("GPL-2.0", "under the GNU General Public License, version 2."),
    ("GPL-3.0", "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("GPL-3.0", "under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
]

#: A line such as "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR MIT".
TAG = "SPDX-License-Identifier:"
TAGGED = re.compile(TAG + r"[ \t]*([(A-Za-z0-9][\w.+()-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)", re.ASCII)


def tagged(text: str) -> Iterator[tuple[str, int]]:
    """Each license that an SPDX line names, and the word where the line starts."""
    for line in TAGGED.finditer(text):
        before = int(split_words(pa.array([text[:line.start()]]), FOLDED).first[-1])
        for name in re.split(r"[ \t]+(?:AND|OR)[ \t]+", re.sub(r"[ \t]+WITH[ \t]+[\w.+-]+", "", line[1])):
            if name.strip("()."):
                yield name.strip("()."), before


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, text string")


class Templates:
    """Shingle sets of notices, grouped by size, with their MinHash values."""

    def __init__(self, names: list[str], texts: list[str], shingle: int, contained: float, sure: float):
        words = split_words(pa.array(texts, pa.string()), FOLDED)
        hashes, self.shingle, self.contained, self.names, self.sets = words.hashes(), shingle, contained, names, []
        sizes: dict[int, list[int]] = {}
        for row in range(len(texts)):
            self.sets.append(np.unique(grams(hashes[words.first[row]:words.first[row + 1]], shingle)))
            if len(self.sets[row]):
                sizes.setdefault(max(4, 1 << (len(self.sets[row]) - 1).bit_length()), []).append(row)
        self.groups = []
        for step, rows in sizes.items():
            least = min(len(self.sets[r]) for r in rows)
            shared = math.ceil(contained * least)
            similarity = shared / (2 * step + least - shared)
            bands = math.ceil(math.log(1 - sure) / math.log(1 - similarity))
            seeds = mix(np.arange(1, bands + 1, dtype=U64))
            tables = []
            for seed in seeds:
                values = {}
                for r in rows:
                    values.setdefault(int(self.band(self.sets[r], seed).min()), []).append(r)
                quick = np.zeros(1 << 16, bool)
                quick[[v & 0xFFFF for v in values]] = True
                tables.append((seed, quick, values))
            self.groups.append((step, tables))

    @staticmethod
    def band(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
        return (shingles ^ seed) * (seed | U64(1))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int]]:
        """Row, license, the largest contained share of one of its notices, and
        the word where that notice starts."""
        words = split_words(texts, FOLDED)
        inside = whole(words.first, self.shingle)
        spot = np.flatnonzero(inside)  # where the shingles within one row start
        shingles, row = grams(words.hashes(), self.shingle)[spot], words.rows()[spot]
        best: dict[tuple[int, str], tuple[float, int]] = {}
        if not len(spot):
            return
        begin = np.searchsorted(row, np.arange(len(texts)))
        place = np.arange(len(row)) - begin[row]
        for step, tables in self.groups:
            blocks = np.flatnonzero(place % step == 0)
            ends = np.append(blocks[1:], len(row))
            joined = np.flatnonzero(row[blocks[:-1]] == row[blocks[1:]])  # blocks with a next one in the same row
            candidates = set()
            for seed, quick, values in tables:
                least = np.minimum.reduceat(self.band(shingles, seed), blocks)
                least[joined] = np.minimum(least[joined], least[joined + 1])
                for window in np.flatnonzero(quick[least & U64(0xFFFF)]).tolist():
                    candidates.update((window, r) for r in values.get(int(least[window]), ()))
            follows = np.zeros(len(blocks), bool)
            follows[joined] = True
            for window, r in sorted(candidates):
                a, b = blocks[window], ends[window + 1] if follows[window] else ends[window]
                share = float(np.isin(self.sets[r], shingles[a:b]).mean())
                key = int(row[a]), self.names[r]
                if share >= self.contained and share > best.get(key, (0, 0))[0]:
                    first = a + int(np.isin(shingles[a:b], self.sets[r]).argmax())
                    best[key] = share, int(spot[first] - words.first[row[a]])
        for (row_, name), found in sorted(best.items()):
            yield row_, name, *found


def with_tags(found: Iterator[tuple[int, str, float, int]], texts: pa.Array) -> Iterator[tuple[int, str, float, int]]:
    """The notices found, and the licenses that only SPDX lines name."""
    seen = set()
    for match in found:
        seen.add(match[:2])
        yield match
    for row in np.flatnonzero(pc.match_substring(texts, TAG).fill_null(False).to_numpy(zero_copy_only=False)).tolist():
        for name, at in tagged(texts[row].as_py()):
            if (row, name) not in seen:
                seen.add((row, name))
                yield row, name, 1.0, at


def licensed(docs: DataFrame, templates: DataFrame | None = None, shingle: int = 5, contained: float = 0.8,
             sure: float = 0.999, block_chars: int = 8 << 20) -> DataFrame:
    """doc_id, license, contained and first_word for each license of which ``docs``
    hold at least the share ``contained`` of a notice's word shingles.

    ``templates`` (license, text) are :data:`NOTICES` unless given; large sets are
    searched in blocks of about ``block_chars`` characters.  Licenses named in SPDX lines
    are found as well, under the name given there.  ASCII case and
    punctuation don't count.  A notice with fewer than ``shingle`` words is never found; null
    and empty texts hold none.  A repeated row repeats its matches.
    """
    templates = (notices(docs.sparkSession) if templates is None else templates).where("license is not null and text is not null")
    schema = "doc_id long, license string, contained double, first_word long"
    blocks = -(-(templates.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        rows = templates.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toPandas()
        known = Templates(rows["license"].tolist(), rows["text"].tolist(), shingle, contained, sure)

        def run(batches: Iterator[pa.RecordBatch], known: Templates = known) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                ids = batch.column(0).to_pylist()
                matches = [(ids[row], *rest) for row, *rest in with_tags(known.matches(batch.column(1)), batch.column(1))]
                if matches:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*matches), (pa.int64(), pa.string(), pa.float64(), pa.int64()))],
                        ["doc_id", "license", "contained", "first_word"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found if blocks < 2 else found.groupBy("doc_id", "license").agg(
        F.max(F.struct("contained", "first_word")).alias("best")).select("doc_id", "license", "best.*")
