"""Near-duplicate groups against all pairs; repeated passages; connected components."""

from __future__ import annotations

import random

import pytest

from ridelake.llm.components import components
from ridelake.llm.near_duplicates import first_of_each_group, least_matches, near_duplicates
from ridelake.llm.repeated_spans import without_repeated_spans
from tests.conftest import data_dir
from tests.llm.made_up import WORD, frame, odd_rows, prose, row, words


def grouped(rows, percent):
    """Every row's set size and smallest reachable id, by comparing all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        found = WORD.findall((text or "").translate(lower))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and label[i] != label[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                label = [label[i] if x == label[j] else x for x in label]
    least = {}
    for (doc_id, _), at in zip(rows, label, strict=True):
        if doc_id is not None:
            least[at] = min(doc_id, least.get(at, doc_id))
    return sorted((str(rows[i][0]), len(sets[i]), str(least.get(at))) for i, at in enumerate(label))


def found_groups(df, percent):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id))
                  for r in near_duplicates(df, percent).collect())


def test_groups_of_odd_rows(spark):
    rows = odd_rows()
    assert found_groups(frame(spark, rows), 85) == grouped([r[:2] for r in rows], 85)


def test_groups_of_a_large_cluster_with_borderline_pairs(spark):
    """Copies with a few changed words each: many pairs lie just above or below the threshold."""
    base, rows = words(100, 5), []
    for i in range(150):
        pick, copy = random.Random(i), list(base)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(100)] = f"new{i}"
        rows.append(row(1000 - i, " ".join(copy)))
    assert found_groups(frame(spark, rows), 85) == grouped([r[:2] for r in rows], 85)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("ridelake.llm.near_duplicates.BLOCK_ROWS", 10)
    rows = [row(i, " ".join(words(100, 7)[:99] + [f"own{i}"])) for i in range(45)]
    assert {c for _, _, c in found_groups(frame(spark, rows), 80)} == {"0"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_of_delivered_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").where("doc_id < 250 or doc_id is null")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found_groups(docs, 85) == grouped(rows, 85)


def test_one_row_of_each_group_stays(spark):
    rows = odd_rows()
    kept = first_of_each_group(frame(spark, rows), 80)
    assert kept.columns == frame(spark, rows).columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == sorted(["0", "3", "4", "5", "6", "7", "9", "10", "11", "-5", "None"])
    assert near_duplicates(frame(spark, []), 85).count() == first_of_each_group(frame(spark, [])).count() == 0


def test_pairs_at_the_threshold_are_seldom_pruned():
    assert least_matches(25, 85, 1e-5) < 25 * 0.85
    assert least_matches(100, 85, 1e-5) > 50


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)] + [(129, 99)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (None, 1)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 99 for i in range(100, 130)}}
    assert components(links.limit(0)).count() == 0


def test_later_copies_of_a_passage_are_cut(spark):
    passage, own = prose(60, 1), [prose(40, i) for i in range(10, 14)]
    rows = [row(2, f"{own[0]} {passage} {own[1]}"), row(1, f"{own[2]}\n{passage}\n{own[3]}"),
            row(3, passage), row(3, passage), row(4, None), row(5, ""), row(None, prose(30, 77)),
            row(6, "Yes. No. So. Yes. No. So."), row(7, f"{own[0].lower()}")]
    got = without_repeated_spans(frame(spark, rows))
    assert got.columns == [c for c in frame(spark, rows).columns if c != "removed_words"] + ["removed_words"]
    text = {}
    for r in got.collect():
        text.setdefault(r.doc_id, []).append((r.text, r.removed_words))
    assert text[1] == [(rows[1][1], 0)]
    assert text[2] == [(f"{own[0]} {own[1]}", 60)]
    assert text[3] == [("", 60), ("", 60)]
    assert text[4] == [(None, 0)] and text[5] == [("", 0)] and text[None] == [(rows[6][1], 0)]
    assert text[6] == [(rows[7][1], 0)]
    assert text[7] == [("", 40)]
    assert without_repeated_spans(frame(spark, [])).count() == 0


def test_passages_of_long_or_broken_sentences_are_cut(spark):
    """One sentence of 60 words, and 60 words that begin and end within sentences."""
    long, broken = " ".join(words(60, 1, 5000)), words(60, 2, 5000)
    broken[30] += "."
    broken = " ".join(broken)
    own = [" ".join(words(20, i, 5000)) for i in range(20, 28)]
    rows = [row(1, f"{own[0]}. {long}. {own[1]}."), row(2, f"{own[2]}. {long}. {own[3]}."),
            row(3, f"{own[4]} {broken} {own[5]}."), row(4, f"{own[6]} {broken} {own[7]}.")]
    got = {r.doc_id: r for r in without_repeated_spans(frame(spark, rows)).collect()}
    assert (got[1].text, got[3].text) == (rows[0][1], rows[2][1])
    assert (got[2].text, got[2].removed_words) == (f"{own[2]}. {own[3]}.", 60)
    assert 40 <= got[4].removed_words <= 60
    assert got[4].text.startswith(own[6]) and got[4].text.endswith(f"{own[7]}.")
