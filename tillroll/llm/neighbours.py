"""Approximate nearest neighbours by inner product, on a robust-pruned graph per shard.

Vectors are dealt to shards of bounded size, each of which becomes a directed
graph. New nodes find their neighbours by a greedy search of the graph so far,
and keep an edge only where no neighbour already kept is much closer to its far
end, which leaves short and long edges alike. Every query runs a beam search in
every shard, and the best results of all shards are merged.

The largest inner product is the shortest distance once each vector has one more
coordinate that brings all of a shard to the same length, so graphs are built on
those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
DEGREE = 32        # edges kept from a node
BUILD_BEAM, BEAM = 64, 160
RELAXED = 1.2      # an edge goes only if a kept neighbour is this many times closer to its end
STARTS = 32        # nodes at which each search begins
BATCH = 2048       # nodes that join the graph together
BLOCK = 256        # searches that advance together


class Graph:
    def __init__(self, vectors: np.ndarray, seed: int = 0):
        """``vectors``: one distinct vector per row."""
        squares = (vectors ** 2).sum(axis=1)
        level = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.points = np.hstack([vectors, level[:, None]]).astype(np.float32)
        self.squares = (self.points ** 2).sum(axis=1)
        n = len(vectors)
        self.edges = np.repeat(np.arange(n), DEGREE).reshape(n, DEGREE)  # a free place points to its own node
        order = np.random.default_rng(seed).permutation(n)
        self.starts = order[:STARTS]
        self._connect(self.starts, np.tile(self.starts, (len(self.starts), 1)))
        done = len(self.starts)
        while done < n:
            batch = order[done:done + min(done, BATCH)]
            parts = np.split(batch, range(BLOCK, len(batch), BLOCK))
            self._connect(batch, np.concatenate([self.search(self.points[part], BUILD_BEAM)[0] for part in parts]))
            done += len(batch)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query and their distances, less the query's own square."""
        b, starts = len(queries), self.starts
        width = max(width, len(starts))
        near = np.zeros((b, width), np.int64)
        far = np.full((b, width), np.inf, np.float32)
        near[:, :len(starts)] = starts
        far[:, :len(starts)] = self.squares[starts] - 2 * queries @ self.points[starts].T
        followed = np.zeros((b, width), bool)
        seen = np.zeros((b, len(self.points)), bool)
        seen[:, starts] = True
        live = np.arange(b)
        while True:
            ahead = np.where(followed[live], np.inf, far[live])
            pick = ahead.argmin(axis=1)
            going = np.isfinite(ahead[np.arange(len(live)), pick])
            live, pick = live[going], pick[going]
            if not len(live):
                return near, far
            followed[live, pick] = True
            found = self.edges[near[live, pick]]
            old = seen[live[:, None], found]
            seen[live[:, None], found] = True
            dots = np.matmul(self.points[found], queries[live][:, :, None])[:, :, 0]
            away = np.where(old, np.inf, self.squares[found] - 2 * dots)
            every = np.hstack([far[live], away])
            best = np.argpartition(every, width - 1, axis=1)[:, :width]
            far[live] = np.take_along_axis(every, best, axis=1)
            near[live] = np.take_along_axis(np.hstack([near[live], found]), best, axis=1)
            followed[live] = np.take_along_axis(np.hstack([followed[live], old]), best, axis=1)

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Give ``nodes`` their edges, and their new neighbours an edge back."""
        for at in range(0, len(nodes), BLOCK):
            self.edges[nodes[at:at + BLOCK]] = self._prune(nodes[at:at + BLOCK], candidates[at:at + BLOCK])
        start, end = np.repeat(nodes, DEGREE), self.edges[nodes].ravel()
        start, end = start[start != end], end[start != end]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        targets, first, counts = np.unique(end, return_index=True, return_counts=True)
        # as many edges back at a time as there are places, so that no edge is lost unseen
        for step in range(math.ceil(counts.max() / DEGREE) if len(counts) else 0):
            take = np.flatnonzero(counts > step * DEGREE)
            places = np.arange(DEGREE) + step * DEGREE
            back = start[np.minimum(first[take, None] + places, len(start) - 1)]
            back = np.where(places < counts[take, None], back, targets[take, None])
            for at in range(0, len(take), BLOCK):
                some = targets[take[at:at + BLOCK]]
                self.edges[some] = self._prune(some, np.hstack([self.edges[some], back[at:at + BLOCK]]))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        candidates = np.sort(candidates, axis=1)
        points, squares = self.points[candidates], self.squares[candidates]
        away = self.squares[nodes, None] + squares - 2 * np.matmul(points, self.points[nodes][:, :, None])[:, :, 0]
        again = np.hstack([np.zeros((len(nodes), 1), bool), candidates[:, 1:] == candidates[:, :-1]])
        away = np.where(again | (candidates == nodes[:, None]), np.inf, np.maximum(away, 0))
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        kept, rows, open_ = np.repeat(nodes[:, None], DEGREE, axis=1), np.arange(len(nodes)), away.copy()
        for place in range(DEGREE):
            pick = open_.argmin(axis=1)
            left = np.isfinite(open_[rows, pick])
            if not left.any():
                break
            kept[left, place] = candidates[rows, pick][left]
            open_[RELAXED ** 2 * between[rows, pick] <= away] = np.inf
            open_[rows, pick] = np.inf
        return kept


class Shard:
    """The vectors of one shard with their ids. Equal vectors are one node of the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.ids, self.first = ids, np.flatnonzero(new)
        self.counts = np.diff(np.append(self.first, len(ids)))
        self.vectors = vectors[self.first]
        self.graph = Graph(self.vectors)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and inner product of up to ``k`` results a query, without rows that have the query's id."""
        asked = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
        near, far = self.graph.search(asked, max(BEAM, 2 * k))
        query, place = np.nonzero(np.isfinite(far))
        node = near[query, place]
        score = (queries[query] * self.vectors[node]).sum(axis=1)
        members = np.minimum(self.counts[node], k + 1)  # ids are in order, so the first ones win ties
        at = np.repeat(self.first[node] - np.cumsum(members) + members, members) + np.arange(members.sum())
        query, score, found = np.repeat(query, members), np.repeat(score, members), self.ids[at]
        other = found != ids[query]
        query, score, found = query[other], score[other], found[other]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[top], found[top], score[top]


def _search_shards(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, shard, ids, vectors = None, None, [], []
        for batch in batches:
            keys = list(zip(batch["size"].to_pylist(), batch["shard"].to_pylist(), batch["asks"].to_pylist()))
            numbers, flat = batch["vec_id"].to_numpy(), batch["vector"]
            at = 0
            while at < len(keys):
                end = next((i for i in range(at, len(keys)) if keys[i] != keys[at]), len(keys))
                size, number, asks = keys[at]
                rows = flat.slice(at, end - at).flatten().to_numpy().reshape(-1, size)
                if (size, number) != key:
                    key, shard, ids, vectors = (size, number), None, [], []
                if asks:
                    if shard is None and ids:
                        shard, ids, vectors = Shard(np.concatenate(ids), np.concatenate(vectors)), [], []
                    for i in range(0, len(rows) if shard else 0, BLOCK):
                        own = numbers[at + i:min(end, at + i + BLOCK)]
                        query, found, score = shard.nearest(own, rows[i:i + BLOCK], k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])
                else:
                    ids.append(numbers[at:end])
                    vectors.append(rows)
                at = end

    return run


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: neither NULL nor all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row that ``asks`` selects.

    ``vectors`` has ``vec_id, embedding``. Scores are inner products in double
    precision; the largest comes first, ties go to the smaller id. A query never
    finds rows with its own id, and finds all others where there are fewer than
    ``k``. Unusable vectors (see ``usable``) and NULL ids take no part, and
    vectors of different lengths are not compared. Queries with repeated ids are
    asked once, with the first of their vectors.
    """
    v = vectors
    rows = v.select(v["vec_id"].cast("long").alias("vec_id"), v["embedding"].cast("array<double>").alias("vector"),
                    F.coalesce(asks, F.lit(False)).alias("query")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    size = F.size("vector").alias("size")
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), size, F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where("query").groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), size, F.lit(True).alias("asks"), "vec_id", "vector")
    # every shard has a task of its own
    found = (stored.unionByName(asked).repartitionById(shards, F.col("shard").cast("int"))
             .sortWithinPartitions("size", "shard", "asks")
             .mapInArrow(_search_shards(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
