"""Finding licence notices in texts.

Hashes of short word runs, thinned to the smallest of every few, are the
fingerprints of the known notices and licence texts.  Where a text has enough
of them, the notice is aligned with the words around it, within a band that
allows for words added or left out.  Of notices that claim the same words, the
one with the most words wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from importlib.resources import files
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read
from usagelens.llm.leaks import plain

WORDS = re.compile(r"\w+")
#: Words in a run, and runs of which the smallest hash is a fingerprint: four equal words always share one.
RUN, WINDOW = 3, 2
#: Words that may be added or left out: so many, or one in so many words of a long notice.
BAND, BAND_SHARE = 3, 10
#: After the last fingerprint of a short notice, no more words than this can match.
MARGIN = 16
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def _text(name: str) -> str:
    return files("usagelens.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def _creative_commons() -> Iterator[tuple[str, str, str]]:
    """The usual notices of the Creative Commons licences."""
    for code, *names in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
                         ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs")):
        yield f"CC-{code}", f"Licensed under CC {code}", f"CC {code}"
        for name in names:
            yield f"CC-{code}", f"licensed under a Creative Commons {name} 4.0 International License", name
            yield f"CC-{code}", f"licensed under the Creative Commons {name} License", name


#: Licence, notice or full text, and the words that tell it from its siblings: a copy has each of the phrases between "/".
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache / 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""", "Apache / 2.0"),
    ("Apache-2.0", _text("Apache-2.0")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Released under the BSD License", "BSD"),
    ("BSD", "Licensed under the BSD License", "BSD"),
    ("BSD", _text("BSD-2-Clause")),
    ("BSD", _text("BSD-3-Clause")),
    *_creative_commons(),
    ("CC0", "Licensed under CC0 1.0", "CC0"),
    ("CC0", "Released under CC0 1.0", "CC0"),
    ("CC0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work"""),
    ("CC0", _text("CC0-1.0")),
    ("GPL", "licensed under the GNU General Public License", "General Public License"),
    ("GPL", "under the terms of the GNU General Public License", "General Public License"),
    ("GPL", _text("GPL-2")),
    ("GPL", _text("GPL-3"), "Use with the GNU Affero General Public License"),
    ("LGPL", "licensed under the GNU Lesser General Public License", "Lesser"),
    ("LGPL", "under the terms of the GNU Lesser General Public License", "Lesser"),
    ("LGPL", "under the terms of the GNU Library General Public License", "Library"),
    ("LGPL", _text("LGPL-2.1")),
    ("LGPL", _text("LGPL-3")),
    ("AGPL", "licensed under the GNU Affero General Public License", "Affero"),
    ("AGPL", "under the terms of the GNU Affero General Public License", "Affero"),
    ("AGPL", _text("GPL-3"), "Remote Network Interaction"),  # the same terms but for one section
    ("ISC", "Released under the ISC License", "ISC"),
    ("ISC", "Licensed under the ISC License", "ISC"),
    ("ISC", _text("ISC"), "provided that the above copyright notice"),
    ("MIT", "Released under the MIT License", "MIT"),
    ("MIT", "Licensed under the MIT License", "MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _text("MIT")),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla / 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0", "Mozilla / 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "Mozilla / 2.0"),
    ("MPL-2.0", _text("MPL-2.0")),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "Released under the Unlicense", "Unlicense"),
    ("Unlicense", _text("Unlicense")),
    ("Zlib", _text("Zlib")),
)


def fingerprints(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the chosen word runs."""
    known = {w: crc32(w.encode("utf-8", "replace")) for w in set(words)}
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count = len(ids) - RUN + 1
    if count < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(count, np.uint64)
    for k in range(RUN):
        runs = (runs ^ ids[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return places, runs[places]


def align(notice: Sequence[str], words: Sequence[str], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``words[shift:]``, with the first and the end of their span.

    A cell packs the number of words, the start and the end into one integer,
    so that the largest has the most words in the shortest span.
    """
    bits, low = 21, (1 << 21) - 1
    known = {w: i for i, w in enumerate(dict.fromkeys(notice))}
    ids = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
    at = np.arange(len(words), dtype=np.int64)
    fresh = at << bits  # the start of a match that begins here
    row = np.zeros(len(words) + 1, np.int64)  # the cell of word j is at j + 1
    for i, wanted in enumerate(notice):
        a, b = max(0, shift + i - band), min(len(words), shift + i + band + 1)
        if a >= b:
            continue
        row[b] = max(row[b], row[b - 1])  # the band has moved on by a word
        equal = np.flatnonzero(ids[a:b] == known[wanted]) + a
        if len(equal):
            before = row[equal]
            begun = np.where(before > 0, before & ~low, fresh[equal])
            row[equal + 1] = np.maximum(row[equal + 1], begun + (1 << 2 * bits) + low - (equal + 1))
            row[a + 1:b + 1] = np.maximum.accumulate(row[a + 1:b + 1])
    best = int(row.max())
    return (best >> 2 * bits, best >> bits & low, low - (best & low)) if best else (0, 0, 0)


class NoticeIndex:
    """Which notices have a fingerprint, and where."""

    def __init__(self, notices: Sequence[tuple[str, ...]], least: float):
        self.notices = [(name, WORDS.findall(plain(text))) for name, text, *_ in notices]
        self.naming = [[f" {' '.join(WORDS.findall(plain(phrase)))} " for phrase in "".join(naming).split("/")]
                       for _, _, *naming in notices]
        self.least, self.owners = least, {}
        for n, (_, words) in enumerate(self.notices):
            for place, value in zip(*(x.tolist() for x in fingerprints(words)), strict=True):
                self.owners.setdefault(value, []).append((n, place))
        self.values = np.array(sorted(self.owners), np.uint64)

    def needed(self, size: int) -> float:
        """Half the fingerprints that a copy of ``size`` words keeps at least when single words are replaced."""
        changed = (1 - self.least) * size
        return max(1, (size - changed - RUN * (changed + 1)) / WINDOW / 2)

    def candidates(self, words: Sequence[str]) -> list[tuple[int, int, int, int, int, int]]:
        """Fingerprints, notice, shift and band of each possible copy, and the words that these fingerprints span."""
        places, values = fingerprints(words)
        if not len(self.values):
            return []
        hit = self.values[np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)] == values
        near: dict[int, list[tuple[int, int]]] = {}
        for at, value in zip(places[hit].tolist(), values[hit].tolist(), strict=True):
            for n, place in self.owners[value]:
                near.setdefault(n, []).append((at - place, at))
        found = []
        for n, hits in near.items():
            size = len(self.notices[n][1])
            band, needed = max(BAND, size // BAND_SHARE), self.needed(size)
            if len(hits) < needed:
                continue
            hits.sort()
            first = 0
            for i in range(1, len(hits) + 1):
                if i == len(hits) or hits[i][0] - hits[first][0] > band:
                    if i - first >= needed:
                        shift = hits[(first + i) // 2][0]
                        close = hits[bisect_left(hits, (shift - band,)):bisect_left(hits, (shift + band + 1,))]
                        ats = [at for _, at in close]
                        found.append((len(ats), n, shift, band, min(ats), max(ats) + RUN))
                    first = i
        return sorted(found, reverse=True)

    def named(self, n: int, words: Sequence[str]) -> bool:
        """Whether ``words`` have what tells the licence of notice ``n`` from its siblings."""
        joined = f" {' '.join(words)} "
        return all(phrase in joined for phrase in self.naming[n] if phrase.strip())

    def find(self, text: str | None) -> list[dict]:
        lower = plain(text or "")
        words = WORDS.findall(lower)
        copies, best = [], np.zeros(len(words), np.int64)  # for each word, the size of a notice that can't win it
        for _, n, shift, band, first, last in self.candidates(words):
            name, notice = self.notices[n]
            if best[first:last].min() >= len(notice):
                continue
            low = max(0, first - MARGIN)
            matched, start, end = align(notice, words[low:last + MARGIN], shift - low, band)
            if matched >= self.least * len(notice) and self.named(n, words[low + start:low + end]):
                copies.append((-matched, -matched / len(notice), low + start, low + end, name))
                covered = best[low + start:low + end]
                np.maximum(covered, matched - (matched < len(notice)), out=covered)
        if not copies:
            return []
        spans, taken, found = [m.span() for m in WORDS.finditer(lower)], np.zeros(len(words), bool), []
        for _, part, start, end, name in sorted(copies):
            if not taken[start:end].any():
                taken[start:end] = True
                found.append((spans[start][0], spans[end - 1][1], name, -part))
        return [{"license": name, "coverage": part, "start": a, "end": b} for a, b, name, part in sorted(found)]


def with_licenses(docs: DataFrame, notices: Sequence[tuple[str, ...]] = NOTICES, least: float = 0.8,
                  name: str = "licenses") -> DataFrame:
    """Add to each row the notices of which its whole ``text`` has at least the part ``least``, with their places.

    A notice is a licence and its text, and may have a third item: the words
    that a copy must have whatever its coverage, as in ``NOTICES``.

    Places are in code points.  A null or empty text has none.  All rows and
    columns are kept; a column named like the new one is replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, least))
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.find(text) for text in texts.to_pylist()], kind)

    return docs.withColumn(name, F.arrow_udf(find, FOUND)(F.col("text").cast("string")))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents of a folder, with its coverage and place."""
    found = with_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")
