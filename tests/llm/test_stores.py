"""Token storage as an exact round trip; graph search against brute force; the whole pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from ridelake.llm.token_store import TokenSegment, encode_ids, new_folder, read_summaries, write_tokens
from ridelake.llm.vector_graph import nearest
from tests.llm.made_up import frame, odd_rows, row

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("top", [2, 256, 257, 50_000, 2 ** 32 - 1])
def test_any_id_is_read_directly(top):
    ids = np.random.default_rng(top).integers(0, top, 3000).astype(np.uint32)
    ids[::3] %= 200
    segment = TokenSegment(encode_ids(ids))
    assert len(segment) == 3000 and (segment.all() == ids).all()
    assert [segment[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert len(TokenSegment(encode_ids(ids[:0]))) == 0


def test_stored_tokens_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    texts = ["It's John's 'tis. don't!! e.g. (a,b) [x]=3.14", "<|endoftext|> a<|ENDOFTEXT|>b <|startoftext|>.",
             "ΑΣ.a ÉTÉ… “q”. é. İx a̸ ≠ 中文。"]
    rows = [r for r in odd_rows() if r[0] is not None] + [row(30 + i, t) for i, t in enumerate(texts)]
    path = new_folder(spark)
    write_tokens(frame(spark, rows), TOKENIZER, path)
    got = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in read_summaries(spark, path).collect())
    tokenizer, at, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert got == expected
    empty = new_folder(spark)
    write_tokens(frame(spark, []), TOKENIZER, empty)
    assert read_summaries(spark, empty).count() == 0


def brute_force(points, query, k):
    own = next(v for i, v in points if i == query)
    apart = sorted((float(np.sqrt(((np.float32(v).astype(float) - np.float32(own)) ** 2).sum())), i)
                   for i, v in points if i != query)
    return [(i, s) for s, i in apart[:k]]


def test_nearest_vectors(spark):
    made = np.random.default_rng(3)
    centres = made.normal(size=(12, 16))
    points = [(i, (centres[i % 12] + 0.4 * made.normal(size=16)).tolist()) for i in range(3000)]
    points += [(5000 + i, points[7][1]) for i in range(40)]
    odd = [(6000, None), (6001, [0.0] * 16), (6002, [None] + [1.0] * 15), (6003, [float("nan")] * 16),
           (6004, [float("inf")] * 16), (None, [1.0] * 16), (6005, [1.0, 2.0])]
    df = spark.createDataFrame([(*p, 1) for p in [*points, points[3], *odd]],
                               "vec_id bigint, embedding array<float>, shard int")
    queries = [7, 5005, *range(100, 3000, 100)]
    got = {}
    for r in nearest(df, df.where(df.vec_id.isin(queries)), 10, shard_rows=1000).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == sorted(queries)
    hits = 0
    for query in queries:
        expected, found = brute_force(points, query, 10), [got[query][i] for i in range(1, 11)]
        hits += len({i for i, _ in expected} & {i for i, _ in found})
        assert [s for _, s in found] == sorted(s for _, s in found)
        exact = dict(brute_force(points, query, 5000))
        assert all(s == pytest.approx(exact[i], abs=1e-12) for i, s in found)
    assert hits >= 0.9 * 10 * len(queries)
    assert [got[7][i][0] for i in range(1, 11)] == list(range(5000, 5010))
    few = df.where("vec_id in (1, 2, 6001)")
    assert sorted((r.query_id, r.vec_id) for r in nearest(few, few).collect()) == [(1, 2), (2, 1)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_pipeline_stages_on_odd_rows(spark):
    import corpus_pipeline

    for rows in (odd_rows(), []):
        docs = frame(spark, rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            new = stage(spark, docs, "")
            assert new.columns == docs.columns and new.count() <= 3 * docs.count()
            docs = new
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == bool(rows)
