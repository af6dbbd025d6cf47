"""License scans: patience alignment of texts with license notices.

Words that occur once in both the text and the notice are anchors; the longest increasing
subsequence of their places is kept, and the gaps between anchors are aligned in the same way. The
share of the notice's words that find a partner is its coverage. Licenses share much of their wording,
so of the notices that match one place only the best aligned counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.shared import named
from ridelake.llm.words import CASELESS_CODES, Words, run_hashes, slices

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met")
_BSD_TWO = (
    f"{_BSD_START}: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce "
    "the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_THREE = (
    f"{_BSD_TWO} 3. Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written "
    "permission.")
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
    "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
    "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT "
    "OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT_START = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this '
    'software and associated documentation files (the "Software"), to deal in the Software '
    'without restriction, including without limitation the rights to use, copy, modify, merge, '
    'publish, distribute, sublicense, and/or sell copies of the Software')
_ISC_START = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
    "in all copies.")


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _under(*names: str) -> tuple[str, ...]:
    """Short notices that name a license, for names that could also stand for something else."""
    return tuple(f"{verb} under {name}" for verb in ("licensed", "released", "distributed") for name in names)


def _spdx(*identifiers: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers)


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    """The notices of a GNU license."""
    name = f"GNU {kind} Public License"
    numbers = (version,) if "." in version else (version, f"{version}.0")
    identifier = f"{short}-{numbers[-1]}"
    return (
        *(f"{name} {sign}{number}" for sign in ("version ", "v") for number in numbers),
        *(f"GNU {short} {sign}{number}" for sign in ("version ", "v") for number in numbers),
        *_under(f"{short}v{version}", f"the {short}v{version}", identifier),
        *_spdx(identifier, f"{identifier}-only", f"{identifier}-or-later", f"{identifier}+"),
        f"licensed under the {name}, version {version}",
        f"under the terms of the {name} version {version} as published by the Free Software Foundation",
        f"it under the terms of the {name} as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version.",
    )


#: Notices as they stand in files and on pages, by SPDX identifier.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2.0",
        "Apache 2.0 License",
        *_under("Apache 2.0", "Apache-2.0"),
        *_spdx("Apache-2.0"),
        'you may not use this file except in compliance with the License. You may obtain a copy of '
        'the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable '
        'law or agreed to in writing, software distributed under the License is distributed on an '
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "MIT": (
        *_under("the MIT License", "MIT License", "MIT"),
        *_spdx("MIT"),
        _MIT_START,
        f"{_MIT_START}, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included "
        'in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
        "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
        "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
        "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "GPL-1.0": _gnu("General", "GPL", "1"),
    "GPL-2.0": _gnu("General", "GPL", "2"),
    "GPL-3.0": _gnu("General", "GPL", "3"),
    "LGPL-2.0": _gnu("Library General", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3"),
    # The start alone leaves open which conditions follow.
    "BSD": (_BSD_START,),
    "BSD-2-Clause": (
        "BSD 2-Clause License", *_spdx("BSD-2-Clause"), _BSD_TWO, f"{_BSD_TWO} {_BSD_END}"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", *_spdx("BSD-3-Clause"), _BSD_THREE, f"{_BSD_THREE} {_BSD_END}"),
    "ISC": (
        *_under("the ISC License"),
        *_spdx("ISC"),
        _ISC_START,
        f'{_ISC_START} THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH '
        "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
        "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    "MPL-1.1": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); '
        "you may not use this file except in compliance with the License.",
    ),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        *_spdx("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "BSL-1.0": (
        "Boost Software License, Version 1.0",
        "Boost Software License 1.0",
        *_spdx("BSL-1.0"),
    ),
    "Unlicense": (
        *_under("the Unlicense"),
        *_spdx("Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        *_under("CC0", "CC0 1.0"),
        *_spdx("CC0-1.0"),
    ),
    **{f"CC-{short}-4.0": (
        f"CC {short} 4.0",
        f"CC-{short}-4.0",
        f"Creative Commons {name} 4.0 International License",
        f"licensed under a Creative Commons {name} 4.0 International License",
    ) for short, name in _CREATIVE_COMMONS.items()},
}

#: Within the same sentence, such a word before a notice turns it around.
_DENIAL = re.compile(rb"(\b(not|never|nor|neither)|n't|n\xe2\x80\x99t)\s[^.!?]*$", re.IGNORECASE)
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:()\"'"]] = True


def bare_words(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words, and their hashes without case and without punctuation at their ends."""
    words = Words(data, bounds)
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(2):
        starts += _MARKS[data[starts]] & (ends - starts > 1)
        ends -= _MARKS[data[ends - 1]] & (ends - starts > 1)
    return words, run_hashes(CASELESS_CODES[data], starts, ends).view(np.int64)


def aligned(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, ascending in both lists."""
    pairs, spans = [], [(0, len(text), 0, len(notice))]
    while spans:
        a, b, c, d = spans.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(notice[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if ours[w] == 1}
        anchors = [(at[w], i) for i, w in enumerate(notice[c:d], c) if theirs[w] == 1 and w in at]
        # Longest increasing run of places in the text: piles by their last place.
        tops: list[int] = []
        piles: list[int] = []
        back = [-1] * len(anchors)
        for i, (place, _) in enumerate(anchors):
            pile = bisect_left(tops, place)
            back[i] = piles[pile - 1] if pile else -1
            tops[pile:pile + 1], piles[pile:pile + 1] = [place], [i]
        i = piles[-1] if piles else -1
        while i >= 0:
            place, other = anchors[i]
            pairs.append((place, other))
            spans.append((place + 1, b, other + 1, d))
            b, d, i = place, other, back[i]
        if anchors:
            spans.append((a, b, c, d))
    return sorted(pairs)


def best_of_each_place(hits: list[tuple]) -> list[tuple]:
    """Drops every match that shares words with a better one.

    A match is text, notice, coverage, first word, length and score.
    """
    kept: list[tuple] = []
    taken: set[int] = set()
    for hit in sorted(hits, key=lambda hit: (-hit[5], hit[3], hit[1])):
        place = range(hit[3], hit[3] + hit[4])
        if taken.isdisjoint(place):
            taken.update(place)
            kept.append(hit)
    return sorted(kept, key=lambda hit: hit[3])


def scanner(notices: Mapping[str, tuple[str, ...]], least: float):
    """An Arrow task that returns the notices found in its texts."""
    listed = []
    for name, versions in sorted(notices.items()):
        for version in versions:
            data = np.frombuffer(version.encode(), np.uint8)
            listed.append((name, bare_words(data, np.array([0, len(data)]))[1]))
    known = np.unique(np.concatenate([words for _, words in listed]))
    member = np.zeros((len(listed), len(known) + 1), bool)
    for i, (_, words) in enumerate(listed):
        member[i, np.searchsorted(known, words)] = True

    def starts(codes: np.ndarray, order: np.ndarray, edge: np.ndarray, i: int, width: int,
               need: float) -> np.ndarray:
        """Places where the notice can begin: enough of its words follow, its rarest among them."""
        terms, missing = np.flatnonzero(member[i]), int(len(listed[i][1]) - need)
        # Of one word more than may be missing, at least one is there.
        rarest = terms[np.argsort(edge[terms + 1] - edge[terms], kind="stable")[:missing + 1]]
        near = np.concatenate([order[edge[t]:edge[t + 1]] for t in rarest])
        if not len(near):
            return near
        # Each place once: those before a rare word, back to the one before it.
        near = np.unique(near)
        back = np.minimum(np.diff(near, prepend=-1), width)
        begin = np.repeat(near - back + 1, back) + np.arange(back.sum()) - np.repeat(np.cumsum(back) - back, back)
        begin = begin[member[i][codes[begin]]]
        sums = np.concatenate([[0], np.cumsum(member[i][codes])])
        return begin[sums[np.minimum(begin + width, len(codes))] - sums[begin] >= need]

    def found(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
        """Text, notice, coverage, first word, length and score of every match.

        The score is the number of paired words less those that only one side has.
        """
        order = np.argsort(codes.astype(np.int16), kind="stable")
        edge = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(known) + 1))])
        for i, (name, notice) in enumerate(listed):
            width, need = len(notice) * 3 // 2 + 2, least * len(notice)
            terms, after = np.searchsorted(known, notice).tolist(), -1
            distinct = len(set(terms))
            for at in starts(codes, order, edge, i, width, need).tolist():
                if at < after:
                    continue
                last = min(at + width, int(np.searchsorted(text, text[at], "right")))
                part = codes[at:last].tolist()
                if len(set(part) & set(terms)) < distinct - (len(terms) - need):
                    continue
                pairs = aligned(part, terms)
                if len(pairs) < need or pairs[0][0]:
                    continue
                size = pairs[-1][0] + 1
                if size - len(pairs) <= max(1, len(terms) // 2):
                    after = at + size
                    yield int(text[at]), name, len(pairs) / len(terms), at, size, 3 * len(pairs) - len(terms) - size

    def denied(data: np.ndarray, words: Words, hit: tuple) -> bool:
        first = max(int(words.first[hit[0]]), hit[3] - 4)
        before = data[words.starts[first]:words.starts[hit[3]]].tobytes()
        return _DENIAL.search(before) is not None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text")):
                words, hashes = bare_words(data, bounds)
                codes = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                codes = np.where(known[codes] == hashes, codes, len(known))
                by_text = defaultdict(list)
                for hit in found(codes, words.text):
                    by_text[hit[0]].append(hit)
                hits = [hit for some in by_text.values() for hit in best_of_each_place(some)
                        if not denied(data, words, hit)]
                if not hits:
                    continue
                text, name, coverage, at, size, _ = zip(*hits, strict=True)
                text = np.array(text)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row + text)), pa.array(name),
                    pa.array(coverage), pa.array(np.array(at) - words.first[text]),
                    pa.array(np.array(size, np.int64)),
                ], ["doc_id", "license", "coverage", "first_word", "n_words"])
    return scan


def license_notices(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES,
                    least: float = 0.9) -> DataFrame:
    """The license notices in documents, with the share of each notice's words that is there.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for each notice found
    with a coverage of ``least`` or more: doc_id, license, coverage, first_word (from 0) and
    n_words of the stretch in the text. Case and punctuation at the ends of words don't matter.
    Only places where enough of the notice's words lie close together are aligned; no match can be
    elsewhere. Where several notices match the same words, only the best aligned one gives a row; words
    that only the text or only the notice has count against it, and the text may have at most half as
    many more words as the notice. Notices denied by a "not" up to four words before them don't count.
    Texts without a notice, null ones included, give no row; repeated rows and notices that stand in a
    text more than once give a row each.
    """
    docs = named(docs, "doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scanner(notices, least),
        f"doc_id {kind}, license string, coverage double, first_word bigint, n_words bigint")
