"""Near-duplicate counts by threshold, against comparing all pairs."""

from __future__ import annotations

from ridelake.llm.threshold_profile import threshold_profile
from tests.llm.made_up import WORD, frame, odd_rows, row, words


def shingles(text):
    found = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def counted(rows, percent):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    sizes = [group.count(g) for g in set(group)]
    return sum(n > 1 for n in sizes), len(sizes)


def test_profile_matches_all_pairs(spark):
    """Made-up texts with one to fifteen changed words each, next to odd rows."""
    rows = [r for r in odd_rows() if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    for family in range(12):
        base = words(150, 100 + family)
        for copy in range(5):
            text = list(base)
            for at in range(copy * (family + 1) // 4):
                text[(at * 37 + copy) % 150] = f"new{copy}"
            rows.append(row(1000 + family * 10 + copy, " ".join(text)))
    got = [(round(100 * r.threshold), r.groups, r.kept_documents) for r in threshold_profile(frame(spark, rows)).collect()]
    assert got == [(p, *counted(rows, p)) for p in (50, 60, 70, 80, 90)]
    assert len({kept for _, _, kept in got}) > 2


def test_profile_of_nothing(spark):
    assert [tuple(r) for r in threshold_profile(frame(spark, []), [80]).collect()] == [(0.8, 0, 0)]
