"""Approximate nearest neighbours by robust-pruned directed graphs, one for each shard of vectors.

A graph grows in batches: a beam search from the shard's centre proposes neighbours for each new
vector, and pruning keeps a candidate only if no nearer kept one is closer to it by the relaxation
factor. Kept edges get their reverse. Queries are beam-searched in every shard, and their best
finds are ranked by exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import named

SHARD_ROWS = 10_000
QUERY_BLOCK = 4_000
DEGREE, BEAM, RELAX = 32, 64, 1.2
#: A query looks further than a new vector does.
QUERY_BEAM = 128


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of points [B, d] to vectors[ids] [B, k]; missing ids (-1) are infinite."""
    apart = vectors[ids]
    apart -= points[:, None]
    return np.where(ids < 0, np.inf, np.einsum("bkd,bkd->bk", apart, apart))


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, points: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each point and their squared distances, nearest first; -1 where there are fewer."""
    ids = np.full((len(points), beam), -1)
    ids[:, 0] = start
    apart = _distances(vectors, ids, points)
    seen = ids < 0
    active = np.arange(len(points))
    while len(active):
        best = np.argmin(np.where(seen[active], np.inf, apart[active]), axis=1)
        seen[active, best] = True
        new = edges[ids[active, best]]
        new = np.where((new[:, :, None] == ids[active][:, None, :]).any(axis=2), -1, new)
        every = np.concatenate([ids[active], new], axis=1)
        reach = np.concatenate([apart[active], _distances(vectors, new, points[active])], axis=1)
        known = np.concatenate([seen[active], new < 0], axis=1)
        order = np.argsort(reach, axis=1, kind="stable")[:, :beam]
        ids[active], apart[active], seen[active] = (
            np.take_along_axis(x, order, axis=1) for x in (every, reach, known))
        active = active[~seen[active].all(axis=1)]
    return ids, apart


def prune(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours of each node among candidates sorted by distance."""
    alive = (ids >= 0) & (ids != own[:, None])
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for i in range(DEGREE):
        first = alive.argmax(axis=1)
        found = alive[rows, first]
        if not found.any():
            break
        chosen = ids[rows, first]
        kept[found, i] = chosen[found]
        between = _distances(vectors, ids, vectors[chosen])
        alive &= ~(found[:, None] & (RELAX ** 2 * between <= apart))
        alive[rows, first] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges [n, DEGREE] (-1: none) and the start node of a graph over distinct vectors."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(1).permutation(n)
    order = order[order != start]
    done = 0
    while done < len(order):
        batch = order[done:done + min(max(done // 4, 1), 512)]
        done += len(batch)
        ids, apart = beam_search(vectors, edges, start, vectors[batch])
        edges[batch] = prune(vectors, batch, ids, apart)
        # Reverse edges: each target chooses anew among its neighbours and the new ones.
        target, source = edges[batch].ravel(), np.repeat(batch, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        gap = ((vectors[target] - vectors[source]) ** 2).sum(axis=1)
        turn = np.lexsort((gap, target))
        target, source = target[turn], source[turn]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        near = place < 2 * DEGREE
        more = np.full((len(nodes), 2 * DEGREE), -1)
        more[np.searchsorted(nodes, target[near]), place[near]] = source[near]
        every = np.concatenate([edges[nodes], more], axis=1)
        reach = _distances(vectors, every, vectors[nodes])
        turn = np.argsort(reach, axis=1, kind="stable")
        every, reach = (np.take_along_axis(x, turn, axis=1) for x in (every, reach))
        full = (every >= 0).sum(axis=1) > DEGREE
        edges[nodes] = every[:, :DEGREE]
        if full.any():
            edges[nodes[full]] = prune(vectors, nodes[full], every[full], reach[full])
    return edges, start


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's index: its distinct vectors as nodes, their edges, and the ids at each node."""
    vectors = np.stack(rows["embedding"].to_numpy())
    nodes, which = np.unique(vectors, axis=0, return_inverse=True)
    members = np.unique(np.stack([which.ravel(), rows["vec_id"].to_numpy()]), axis=1)
    edges, start = build_graph(nodes.astype(np.float32))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "width": rows["width"].iloc[:1], "start": [start],
        "nodes": [nodes.astype(np.float64).tobytes()], "edges": [edges.astype(np.int32).tobytes()],
        "members": [members.astype(np.int64).tobytes()]}, index=rows.index[:1])


def shard_searcher(k: int):
    """A task that finds k ids in a shard for each of a block of queries."""
    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or index.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = index.iloc[0]
        nodes = np.frombuffer(shard["nodes"]).reshape(-1, int(shard["width"]))
        edges = np.frombuffer(shard["edges"], np.int32).reshape(-1, DEGREE)
        node, vec_id = np.frombuffer(shard["members"], np.int64).reshape(2, -1)
        first = np.searchsorted(node, np.arange(len(nodes) + 1))
        points = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
        narrow, found = nodes.astype(np.float32), []
        for at in range(0, len(points), 512):
            part = points[at:at + 512]
            ids, _ = beam_search(narrow, edges, int(shard["start"]), part.astype(np.float32),
                                 max(QUERY_BEAM, 2 * k))
            for query, point, near in zip(queries["query_id"].iloc[at:at + 512], part, ids, strict=True):
                near = near[near >= 0]
                exact = np.sqrt(((nodes[near] - point) ** 2).sum(axis=1))
                # Ids at a node ascend, so the k + 1 first of each node hold all that can count.
                own = [vec_id[first[i]:min(first[i + 1], first[i] + k + 1)] for i in near]
                scores = np.repeat(exact, [len(x) for x in own])
                own = np.concatenate(own)
                scores, own = scores[own != query], own[own != query]
                best = np.lexsort((own, scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": own[best], "score": scores[best]}))
        return pd.concat(found)
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    Both inputs need vec_id (integer) and embedding (array of numbers); other columns are ignored.
    Score is the Euclidean distance of the original vectors in double precision; ties go to the
    smaller vec_id. A query's own id is never among its results. Vectors that are null, zero, or
    hold a null or non-finite component take no part, and only vectors of equal length are compared.
    An id counts once, with its nearest vector; of repeated query ids, the least vector is searched.
    With k vectors or fewer besides the query, all that the search reaches are returned.

    Shards hold about ``shard_rows`` vectors, dealt by a hash of the id; a shard's equal vectors are
    one node. Queries go to every shard in blocks.
    """
    rows, asked = (_valid(x) for x in (vectors, queries))
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    key = ["shard", "width"]
    index = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .repartition(4 * shards, *key).groupBy(*key)
             .applyInPandas(index_shard, "shard int, width int, start int, nodes binary, "
                                         "edges binary, members binary").checkpoint())
    asked = (asked.groupBy(F.col("vec_id").alias("query_id"))
             .agg(F.min(F.struct("embedding", "width")).alias("first"))
             .select("query_id", "first.*",
                     F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    parts = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = 4 * shards * blocks
    key = [*key, "block"]
    found = (asked.repartition(tasks, *key).groupBy(*key)
             .cogroup(parts.repartition(tasks, *key).groupBy(*key))
             .applyInPandas(shard_searcher(k), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _valid(rows: DataFrame) -> DataFrame:
    rows = named(rows, "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                    F.size("embedding").alias("width")))
