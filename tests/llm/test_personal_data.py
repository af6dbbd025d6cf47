"""Personal data: patterns, the tagger's gradients and its accuracy. All values are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ridelake.llm import jobs
from ridelake.llm.personal_data import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    labelled,
    passes_luhn,
    personal_data,
    plain_spans,
    reconciled,
    shapes,
    tagged,
    trained_tagger,
)
from ridelake.llm.tagger import N_SYMBOLS, Tagger
from tests.llm.made_up import frame, odd_rows, prose, row

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


@pytest.fixture(scope="module")
def tagger():
    return trained_tagger([prose(20, i) for i in range(300)])


def test_shapes_match_the_patterns():
    pick = random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choice("ab1.2-@+_ 3(%)") for _ in range(pick.randrange(30)))
        assert list(shapes(text)) == [(kind, m.start(), m.end()) for kind, pattern in enumerate(PATTERNS)
                                      for m in re.finditer(pattern, text)]


def test_matches_that_cannot_be_right_are_left_out():
    text = "1.2.3.256 1.2.3.4.5 4111 1111 1111 1111 4111111111111112 +49 (30) 1234567 +12345 é a.b@c.d.e"
    assert [(kind, text[start:end]) for kind, start, end in plain_spans(text)] == [
        (EMAIL, "a.b@c.d.e"), (IP, "1.2.3.4"), (PHONE, "+49 (30) 1234567")]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    card = "pay 4111-1111 1111-1111."
    assert [card[s:e] for kind, s, e in plain_spans(card) if kind == CARD] == ["4111-1111 1111-1111"]


def test_long_runs_take_linear_time():
    assert not plain_spans("a" * 2_000_000) and not plain_spans("1" * 2_000_000)
    assert not plain_spans("@" * 500_000 + "1." * 2 + "+" * 500_000)


def test_gradients():
    pick = np.random.default_rng(0)
    model, read = Tagger.new(2, 5, 1), pick.integers(0, N_SYMBOLS, (7, 3))
    tags = np.array([[0, 1, 2, 2, 0, 3, 4], [0, 0, 0, 1, 1, 2, 0], [3, 4, 4, 0, 0, 0, 1]]).T
    for name, value in list(vars(model).items()):
        setattr(model, name, value.astype(np.float64))
    _, found = model.gradients(read, tags)
    for name, gradient in found.items():
        value = getattr(model, name)
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = value[at], []
        for step in (1e-4, -1e-4):
            value[at] = kept + step
            losses.append(model.gradients(read, tags)[0])
        value[at] = kept
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2), name


def test_held_out_accuracy(tagger):
    read, tags = labelled([prose(20, i) for i in range(1000, 1200)], 1500, 99)
    got, gain = tagger.tags(read)
    found, right = ({(row, *span[:3]) for row in range(1500) for span in tagged(t[:, row], gain[:, row])}
                    for t in (got, tags))
    assert len(found & right) > 0.88 * max(len(found), len(right))


def test_overlapping_finds_are_reconciled():
    assert reconciled([(0, 0, 10, 3.0), (1, 8, 20, 5.0), (0, 19, 30, 3.0), (0, 0, 10, 3.0)]) == [(0, 0, 10), (0, 19, 30)]
    assert reconciled([(0, 0, 10, 3.0), (1, 8, 20, 7.0), (0, 19, 30, 3.0)]) == [(1, 8, 20)] and not reconciled([])


def test_documents(spark, tagger):
    long = prose(4000, 5)
    rows = [*odd_rows(), row(50, "é mail jane.roe@mail.example.com now"), row(51, long + " 10.0.0.7 " + long),
            row(52, f"{prose(12, 1)} write to bobby.lee (at) example.org {prose(12, 2)}")]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.plain) for s in r.spans]
           for r in personal_data(frame(spark, rows), tagger=tagger).collect()}
    assert got[50] == [("email", 7, 32, True)]
    assert got[51] == [("ip", len(long) + 1, len(long) + 9, True)]
    assert [(kind, rows[-1][1][start:end], plain) for kind, start, end, plain in got[52]] == [
        ("email", "bobby.lee (at) example.org", False)]
    assert not any(got[i] for i in (None, -5, 0, 4, 5, 6, 7, 10, 11)) and set(KINDS) >= {s[0] for v in got.values() for s in v}
    assert personal_data(frame(spark, []), tagger=tagger).count() == 0


def test_listed_places_and_digest(spark, tmp_path, monkeypatch, tagger):
    """The job's digest columns against the patterns."""
    monkeypatch.setattr(jobs.personal_data, "trained_tagger", lambda pieces: tagger)
    rows = [row(1, "from 10.0.0.7, é a@b.org and 4111111111111111"), row(2, None), row(3, "8.8.8.8 8.8.4.4")]
    frame(spark, rows).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    for got, (doc_id, text, *_) in zip(jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect(),
                                       rows, strict=True):
        spans = plain_spans(text or "")
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert tuple(got) == (doc_id, *[sum(s[0] == k for s in spans) for k in range(4)],
                              hashlib.sha256(listed.encode()).hexdigest(), listed)
