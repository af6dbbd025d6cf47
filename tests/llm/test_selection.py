"""Quality rules, language profiles, source mixing, packing, licence scans and shards."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import perplexity
from ridelake.llm.language import identify_languages
from ridelake.llm.licenses import NOTICES, aligned, license_notices, scanner
from ridelake.llm.mixing import mixed, repeats, source_targets
from ridelake.llm.packing import best_fit, packed
from ridelake.llm.perplexity import (
    BITS,
    LETTERS,
    ORDER,
    count_sequences,
    discounts,
    quality_rules,
    sequence_chances,
)
from ridelake.llm.sharding import kd_tree_shards
from tests.conftest import data_dir
from tests.llm.made_up import WORD, frame, odd_rows, prose, row, words


def statistics(text):
    text = text or ""
    found = WORD.findall(text)
    runs = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    failed = len(found) < 50 or 100 * len(covered) > 50 * len(found)
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
            sum(n - 1 for n in lines.values()), len(covered), failed)


def test_text_statistics(spark):
    rows = [*odd_rows(), row(20, "a b\n\na b\n\n a b\n#x\n#x"), row(21, "\n".join(["same line here"] * 40))]
    got = quality_rules(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                    r.base_failed) for r in got) == Counter((r[0], *statistics(r[1])) for r in rows)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality_rules(frame(spark, [])).count() == 0


def test_unlike_text_lies_outside_the_band(spark):
    rows = [row(i, prose(200, i)) for i in range(60)] + [row(99, "zq##| xj&&| " * 3 + " ".join(
        f"{chr(97 + i % 26)}z|q{chr(97 + i * 7 % 26)}x%" for i in range(200)))]
    kept = {r.doc_id: r.kept for r in quality_rules(frame(spark, rows)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_copies_and_rare_languages_do_not_narrow_the_band(spark):
    rows = [row(i, prose(200, 1)) for i in range(80)] + [row(100 + i, prose(120 + 9 * i, 50 + i)) for i in range(20)]
    rows += [row(200 + i, prose(150, 90 + i), lang="xx") for i in range(3)]
    assert all(r.kept for r in quality_rules(frame(spark, rows)).collect() if r.doc_id >= 80)


def test_predictable_wording_lies_below_the_band(spark):
    """A few short words in ever new order, made up for the test, pass the text statistics."""
    pick = random.Random(4)
    few = prose(60, 3).lower().replace(".", "").split()[:14]
    rows = [row(i, prose(200, i)) for i in range(300)]
    rows += [row(1000 + i, " ".join(pick.choice(few) for _ in range(150))) for i in range(12)]
    got = {r.doc_id: r for r in quality_rules(frame(spark, rows)).collect()}
    assert all(r.kept == (doc_id < 1000) for doc_id, r in got.items())
    assert all(not r.base_failed and r.perplexity < r.lower for doc_id, r in got.items() if doc_id >= 1000)


def test_common_junk_lies_outside_the_band(spark):
    """Signs after every word, made up for the test, in so many texts that the model knows them."""
    rows = [row(i, prose(60 + i, i)) for i in range(100)]
    rows += [row(i, " ".join(w + "#*$%&"[(i + k * k) % 5] * 3 for k, w in enumerate(prose(150, i).split())))
             for i in range(100, 108)]
    rows += [row(i, prose(150, i).replace(" ", " | ")) for i in range(108, 112)]
    kept = {r.doc_id: r.kept for r in quality_rules(frame(spark, rows)).collect() if not r.base_failed}
    assert len(kept) == len(rows) and all(kept[i] == (i < 100) for i in kept)


def test_chances_leave_out_the_occurrence_they_are_for(spark):
    texts = [prose(150, i).encode() for i in range(4)]
    runs = Counter(tuple(LETTERS[b] for b in t[i:i + ORDER])
                   for t in texts for i in range(len(t) - ORDER + 1))
    levels = {ORDER: runs}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = Counter(run[1:] for run in levels[n + 1])
    cuts = {n: discounts([sum(c == i for c in level.values()) for i in range(1, 5)])
            for n, level in levels.items()}
    after = {}
    for level in levels.values():
        for run, c in level.items():
            after.setdefault(run[:-1], {}).setdefault(len(run), {})[run] = c

    def chance(run, gone):
        """Plain modified Kneser-Ney, with one occurrence of the run taken away if it is gone."""
        if not run:
            return 1 / 2 ** BITS
        counts = dict(after[run[:-1]][len(run)])
        counts[run] -= gone
        total, cut = sum(counts.values()), cuts[len(run)]
        shorter = chance(run[1:], gone and counts[run] == 0)
        if not total:
            return shorter
        left = sum(cut[min(c, 3)] for c in counts.values())
        return (counts[run] - cut[min(counts[run], 3)] + left * shorter) / total

    counted = spark.createDataFrame([(t.decode(),) for t in texts], "text string") \
        .mapInArrow(count_sequences, "sequence int, n bigint").groupBy("sequence").sum("n")
    counted = counted.toDF("sequence", "n")
    got = {r.sequence: r.chance for r in sequence_chances(counted).collect()}
    expected = {sum(int(c) << BITS * (ORDER - 1 - i) for i, c in enumerate(run)): math.log(chance(run, 1))
                for run in runs}
    assert got == pytest.approx(expected, abs=1e-4)


def test_model_in_parts_gives_the_same_result(spark, monkeypatch):
    docs = frame(spark, [row(i, prose(80, i)) for i in range(8)] + odd_rows())
    whole = {(r.doc_id, r.n_words): r.perplexity for r in quality_rules(docs).collect()}
    monkeypatch.setattr(perplexity, "PART_SEQUENCES", 2000)
    monkeypatch.setattr(perplexity, "HELD_SEQUENCES", 500)
    parts = {(r.doc_id, r.n_words): r.perplexity for r in quality_rules(docs).collect()}
    assert parts.keys() == whole.keys()
    for key, value in whole.items():
        assert parts[key] == (value if value is None else pytest.approx(value, rel=1e-5))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = identify_languages(docs, docs["doc_id"] % 5 != 0).where("doc_id % 5 = 0").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_rows(spark):
    got = identify_languages(frame(spark, [*odd_rows(), row(50, "123 !? 4")]))
    assert got.columns.count("score") == 1 and "Score" not in got.columns
    for r in got.collect():
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred, r.score > 0) == (("en", True) if letters else ("und", False)), r.text
    assert identify_languages(frame(spark, [])).count() == 0
    unlabelled = frame(spark, [row(1, "some text", None)])
    assert [(r.lang_pred, r.score) for r in identify_languages(unlabelled).collect()] == [("und", 0)]


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing out what capped sources leave, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        capped = {s for s in open_ if target[s] >= most * sizes[s]}
        target.update({s: most * sizes[s] for s in capped})
        open_ -= capped
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 90, None: 40}, {"a": 0, "b": 3}, {"x": 7}, {"é": 1, "z": 1000, "Z": 1, "y": 0},
    {f"s{i}": (i * 37) % 101 for i in range(30)}, {"a": 0}])
def test_source_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == {s: pytest.approx(t) for s, t in shares(sizes).items()}


def test_mix_takes_each_source_near_its_target(spark):
    rows = [row(i, prose(20 + i % 50, i), source="abc"[min(i % 7, 2)]) for i in range(1500)]
    df = frame(spark, rows)
    plan = repeats(df).collect()
    taken = defaultdict(int)
    for r in plan:
        taken[r.source, r.target, r.source_size] += r.copies * r.size
        assert 0 <= r.copies <= 3
    for (_, target, _), words in taken.items():
        assert words == pytest.approx(target, rel=0.15)
    assert plan == repeats(df.repartition(3)).orderBy("doc_id").collect() or \
        sorted(plan) == sorted(repeats(df.repartition(3)).collect())
    copies = Counter(r.doc_id for r in mixed(df).collect())
    assert copies == +Counter({r.doc_id: r.copies for r in plan})


def test_mix_of_odd_rows(spark):
    df = frame(spark, odd_rows())
    assert repeats(df).count() == df.count() and mixed(df).columns == df.columns
    assert mixed(frame(spark, [])).count() == repeats(frame(spark, [])).count() == 0


def test_packing_is_lossless_and_tight(spark):
    rows = [*odd_rows(), *(row(100 + i, prose(30 + i * 13 % 700, i)) for i in range(200))]
    got = packed(frame(spark, rows).coalesce(1)).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    pieces = Counter()
    for r in got:
        assert r.capacity in (1024, 2048, 4096)
        assert r.n_words == sum(p.n_words for p in r.parts) == len(WORD.findall(r.text)) <= r.capacity
        assert r.capacity == 1024 or r.n_words > r.capacity // 2
        for p in r.parts:
            pieces[p.doc_id] += p.n_words
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(WORD.findall(text or ""))
    assert pieces == +expected
    assert sum(r.n_words for r in got) > 0.95 * sum(r.capacity for r in got)
    assert packed(frame(spark, [])).count() == 0


def least_capacity(lengths, capacities):
    """The least total capacity of any packing, over all ways to group the pieces."""
    def place(left, groups):
        if not left:
            return sum(min(c for c in capacities if c >= g) for g in groups)
        options = [groups[:i] + [g + left[0]] + groups[i + 1:] for i, g in enumerate(groups)]
        return min(place(left[1:], o) for o in [*options, [*groups, left[0]]] if max(o) <= capacities[-1])
    return place(lengths, [])


def test_best_fit_comes_near_the_best_of_all_packings():
    ratios = []
    for seed in range(25):
        lengths = np.random.default_rng(seed).integers(1, 17, 7)
        place, capacity = best_fit(lengths, (4, 8, 16))
        filled = np.bincount(place, lengths)
        assert (filled <= capacity).all() and filled.sum() == lengths.sum()
        ratios.append(capacity.sum() / least_capacity(lengths.tolist(), (4, 8, 16)))
    assert max(ratios) <= 1.34 and np.mean(ratios) <= 1.05


def test_license_notices(spark):
    # Notices set into made-up text.
    apache = "Licensed under the Apache License, Version 2.0"
    gpl = "This work is licensed under the GNU General Public License, version 3."
    rows = [row(1, f"{prose(30, 1)} {apache}. {prose(30, 2)}"), row(2, f"{gpl}\n{gpl.upper()}"),
            row(3, "the License of the Apache is under version"), row(4, None), row(5, ""),
            row(6, "released under\nthe (MIT) license"), row(7, "the " * 3000), row(6, "x")]
    got = sorted((r.doc_id, r.license, r.first_word, r.n_words)
                 for r in license_notices(frame(spark, rows)).collect())
    assert got == [(1, "Apache-2.0", 30, 7), (2, "GPL-3.0", 3, 9), (2, "GPL-3.0", 15, 9), (6, "MIT", 0, 5)]
    assert license_notices(frame(spark, [])).count() == 0


def test_licenses_with_shared_wording_are_told_apart(spark):
    """Every notice, set into made-up text, gives one row with its own license."""
    listed = [(name, notice) for name, versions in NOTICES.items() for notice in versions]
    rows = [row(i, f"{prose(30, i)} {notice} {prose(30, i + 500)}") for i, (_, notice) in enumerate(listed)]
    got = sorted((r.doc_id, r.license, r.first_word, r.n_words)
                 for r in license_notices(frame(spark, rows)).collect())
    assert got == [(i, name, 30, len(notice.split())) for i, (name, notice) in enumerate(listed)]


@pytest.mark.parametrize(("text", "license"), [
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("see the Apache License 2.0 for more", "Apache-2.0"),
    ("the GNU General Public License, version 2.0", "GPL-2.0"), ("GNU General Public License v2", "GPL-2.0"),
    ("GNU Lesser General Public License v3.0", "LGPL-3.0"), ("Released under GPLv3.", "GPL-3.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("licensed under CC0", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("SPDX-License-Identifier: MIT", "MIT"),
    ("This file is not licensed under the MIT License", None), ("isn't covered by the Apache License 2.0", None),
    ("Do not remove. Licensed under the MIT License", "MIT"), ("Apache has a new License since 2.0", None),
])
def test_short_forms_of_notices(text, license):
    assert scanned([text]) == ([(0, license)] if license else [])


def scanned(texts):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    return [(r["doc_id"], r["license"]) for out in scanner(NOTICES, 0.9)([batch]) for r in out.to_pylist()]


def test_no_notice_is_missed_by_looking_near_its_rarest_words():
    """Notices with a word in ten lost or replaced, set into made-up text, against aligning every place."""
    pick, notices = random.Random(5), {"a": (" ".join(words(40, 7)),), "b": (" ".join(words(12, 8)), "one two three")}
    texts = []
    for i in range(60):
        notice = pick.choice([n for some in notices.values() for n in some]).split()
        for _ in range(pick.randrange(len(notice) // 8 + 2)):
            notice[pick.randrange(len(notice))] = pick.choice(["", "changed", "more words"])
        texts.append(" ".join([*words(30, i), *notice, *words(30, i + 100)]))
    expected = set()
    for i, text in enumerate(texts):
        text = text.split()
        for name, some in notices.items():
            for notice in (n.split() for n in some):
                for at in range(len(text)):
                    pairs = aligned(text[at:at + len(notice) * 3 // 2 + 2], notice)
                    if (len(pairs) >= 0.9 * len(notice) and pairs[0][0] == 0
                            and pairs[-1][0] + 1 - len(pairs) <= max(1, len(notice) // 2)):
                        expected.add((i, name))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    got = {(r["doc_id"], r["license"]) for out in scanner(notices, 0.9)([batch]) for r in out.to_pylist()}
    assert got == expected and 10 < len(got) < 60


def test_alignment_keeps_order():
    assert aligned([1, 2, 9, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    pairs = aligned([5, 1, 7, 2, 8, 3], [0, 1, 2, 3, 4])
    assert pairs == [(1, 1), (3, 2), (5, 3)]
    assert aligned([], [1]) == [] and aligned([2], [1]) == []


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_even_and_numbered(spark, shards):
    rows = [row(i, prose(20 + i % 30, i), source="hot" if i % 3 == 0 else f"s{i % 11}") for i in range(3000)]
    by = defaultdict(list)
    for r in kd_tree_shards(frame(spark, [*rows, *odd_rows()[:9]]), shards).collect():
        by[r.shard].append(r)
    sizes = [sum(r.size for r in v) for v in by.values()]
    assert sorted(by) == list(range(shards)) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())


def test_shards_of_odd_rows(spark):
    got = kd_tree_shards(frame(spark, odd_rows()), 8).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 1) for r in odd_rows())
    assert {r.shard for r in got} <= set(range(8))
    assert kd_tree_shards(frame(spark, []), 8).count() == 0
