"""Communities of zones, against merging the best pair of groups one by one."""

from __future__ import annotations

from collections import Counter

from ridelake.jobs import exploration
from ridelake.operators.communities import communities
from ridelake.plans.silver import with_silver
from tests.helpers import duck_rows

SCHEMA = "src bigint, dst bigint, weight bigint"


def quality(edges, group):
    total = sum(w for _, _, w in edges)
    inside, ends = 0, Counter()
    for a, b, w in edges:
        inside += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return inside / total - sum((n / (2 * total)) ** 2 for n in ends.values())


def merged_one_by_one(edges):
    total = sum(w for _, _, w in edges)
    group, ends, between = {}, Counter(), Counter()
    for a, b, w in edges:
        group[a], group[b] = a, b
        ends[a] += w
        ends[b] += w
        if a != b:
            between[min(a, b), max(a, b)] += w
    while between:
        (a, b), gain = max(((p, w / total - ends[p[0]] * ends[p[1]] / (2 * total ** 2))
                            for p, w in between.items()), key=lambda x: x[1])
        if gain <= 1e-12:
            break
        group = {k: a if g == b else g for k, g in group.items()}
        ends[a] += ends.pop(b)
        joined = Counter()
        for (c, d), w in between.items():
            c, d = (a if c == b else c), (a if d == b else d)
            if c != d:
                joined[min(c, d), max(c, d)] += w
        between = joined
    return group


def test_zones_are_grouped_as_well_as_by_greedy_merging(spark, small_dir):
    edges = duck_rows(small_dir, with_silver("""
        SELECT pulocationid, dolocationid, count(*) FROM silver
        WHERE pulocationid NOT IN (264, 265) AND dolocationid NOT IN (264, 265) GROUP BY 1, 2""")).rows
    rows = exploration.zone_communities(spark, small_dir).collect()
    got = {r.location_id: r.community for r in rows}
    assert len(rows) == len(got) and set(got) == {z for a, b, _ in edges for z in (a, b)}
    assert all(got[c] == c and c <= z for z, c in got.items())
    assert quality(edges, got) >= 0.9 * quality(edges, merged_one_by_one(edges))


def test_made_up_groups_are_found(spark):
    """Three made-up groups of five nodes with many trips inside and few between; one node has a loop only."""
    edges = [(g + i, g + j, 10) for g in (0, 10, 20) for i in range(5) for j in range(i)]
    edges += [(0, 10, 1), (11, 21, 1), (22, 3, 1), (0, 0, 4), (30, 30, 2)]
    got = dict(map(tuple, communities(spark.createDataFrame(edges, SCHEMA)).collect()))
    assert got == {30: 30} | {g + i: g for g in (0, 10, 20) for i in range(5)}
    assert communities(spark.createDataFrame([], SCHEMA)).count() == 0
