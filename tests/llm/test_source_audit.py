"""The source audit against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ridelake.llm.source_audit import source_divergence
from tests.conftest import data_dir
from tests.llm.made_up import frame, odd_rows, row

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def audited(rows, least_docs=10, top=10):
    counts, docs, sources, found = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(of, kept=kept):
            total = sum(of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (of[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        share = {s: shares(counts[lang, s]) for s in names}
        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        for s, own in share.items():
            parts = {
                "pair": {o: sum(apart(own[t], share[o][t]) for t in kept) for o in names if o != s},
                "term": {t: apart(own[t], usual[t]) for t in kept if counts[lang, s][t] and own[t] > usual[t]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)
                          if part == "pair" or rank <= top}
    return found


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_whole_documents(spark, digest_bits):
    """With five bits, every digest stands for many terms."""
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    got = [tuple(r) for r in source_divergence(docs, digest_bits=digest_bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == audited([(r.text, r.lang, r.source) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [*odd_rows(), row(30, "Ab aB\nab é É x-Y", "xx", "p"), row(31, "ab ab zz", "xx", "q"), row(32, None, "xx", "r")]
    for least in (1, 2, 50):
        got = [tuple(r) for r in source_divergence(frame(spark, rows), least, 3).collect()]
        assert set(got) == audited([(r[1], r[2], r[3]) for r in rows], least, 3) and len(got) == len(set(got))
    assert source_divergence(frame(spark, [])).count() == 0
