"""Near copies among embeddings: an epsilon grid order join, exact at any cosine.

Unit vectors whose cosine reaches the threshold lie within a distance epsilon,
and so do their coordinates on every principal axis. Vectors are put in the order
of their grid cells (of side epsilon) on the leading axes, and the sequence is
joined with itself interval by interval: two intervals whose boxes are further
apart than epsilon are skipped, others are split and looked at again, down to
blocks that are compared outright. The intervals of the upper levels are rows of
a small table, those within a tile are handled by one task per pair of tiles.

Equal vectors are one node throughout. Tasks return how many vectors a node is
linked with and one edge per node towards those it is connected with, so a dense
group costs comparisons, but no rows per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from siteledger.llm.groups import connected_groups
from siteledger.llm.texts import stored

THRESHOLD = 0.9
#: Leading principal axes that order and box vectors.
AXES = 8
#: Vectors of a tile at most, tiles at least (for small tables to use all cores), and vectors compared outright.
TILE, TILES, BLOCK = 16_384, 8, 1_024
#: Intervals that one of the next higher level consists of, as a power of two.
FAN_BITS = 3
#: Distances are compared with this much room for rounding.
ROOM = 1e-9


def unit_rows(packed: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length 1, in double precision."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def named_vectors(vectors: DataFrame, vec_id: str, embedding: str, kind: str) -> DataFrame:
    """(``id``, ``node``, ``size``, ``packed``): a vector's name, length and bytes, NULL for one that links with nothing."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, packed = [], [], []
            for vector in batch.column(1):
                values = vector.values if vector.is_valid else None
                good = values is not None and len(values) and not values.null_count
                data = values.to_numpy(zero_copy_only=False).astype(kind) if good else None
                good = good and np.isfinite(data).all() and data.any()
                data = (data + 0.0).tobytes() if good else None  # -0.0 is 0.0
                names.append(hashlib.blake2b(data, digest_size=16).digest() if good else None)
                sizes.append(len(values) if good else None)
                packed.append(data)
            arrays = [pa.array(names, pa.binary()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "node", "size", "packed"])

    id_type = vectors.schema[vec_id].dataType.simpleString()
    return vectors.select(vec_id, embedding).mapInArrow(run, f"id {id_type}, node binary, size int, packed binary")


def principal_axes(nodes: DataFrame, kind: str) -> np.ndarray:
    """The leading principal axes of all ``nodes`` (of one length), as columns.

    Tasks add up products of coordinates; only their sums reach the driver.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column(0).to_pylist(), kind)
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = nodes.select("packed").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    order = np.argsort(sums["at"].to_numpy())
    side = math.isqrt(len(order))
    _, axes = np.linalg.eigh(sums["value"].to_numpy()[order].reshape(side, side))
    return np.ascontiguousarray(axes[:, ::-1][:, :AXES])


def tiles_of(nodes: DataFrame, axes: np.ndarray, epsilon: float, kind: str) -> DataFrame:
    """``nodes`` with their coordinates ``at`` on the axes and the ``tile`` of the grid order they fall in."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = unit_rows(batch.column(1).to_pylist(), kind) @ axes
                cells = np.floor(at / epsilon).astype(np.int32)
                arrays = [pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(at), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], ["node", "packed", "weight", "cells", "at"])

    placed = nodes.select("node", "packed", "weight").mapInArrow(place, "node binary, packed binary, weight long, cells array<int>, at array<double>")
    n = nodes.count()
    tiles = max(math.ceil(n / TILE), min(TILES, math.ceil(n / BLOCK)), 1)
    # Vectors of one cell go by name, so that a dense cell is spread over tiles.
    ordered = placed.repartitionByRange(tiles, "cells", "node")
    return stored(ordered.select("node", "packed", "weight", "at", F.spark_partition_id().alias("tile")), "tiles")


def near_tiles(tiled: DataFrame, n_axes: int, epsilon: float) -> DataFrame:
    """Pairs (``a``, ``b``, a <= b) of tiles whose boxes are within ``epsilon``, found from the top of the interval tree down."""
    edges = [f(F.get("at", F.lit(i))).alias(f"{name}{i}") for i in range(n_axes) for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = stored(tiled.groupBy("tile").agg(*edges), "boxes")
    last = boxes.agg(F.max("tile")).first()[0]
    levels = max(1, math.ceil(last.bit_length() / FAN_BITS))
    pairs = tiled.sparkSession.createDataFrame([(0, 0)], "a int, b int")
    for level in range(levels - 1, -1, -1):
        interval = F.shiftright("tile", FAN_BITS * level).alias("of")
        merged = boxes.groupBy(interval).agg(
            *[f(f"{name}{i}").alias(f"{name}{i}") for i in range(n_axes) for name, f in (("lo", F.min), ("hi", F.max))]
        )
        one, two = (merged.select(*[F.col(c).alias(f"{c}_{side}") for c in merged.columns]) for side in "ab")
        joined = pairs.join(one, F.shiftright("of_a", FAN_BITS) == pairs["a"]).join(two, F.shiftright("of_b", FAN_BITS) == pairs["b"])
        gaps = [F.greatest(F.lit(0.0), F.col(f"lo{i}_a") - F.col(f"hi{i}_b"), F.col(f"lo{i}_b") - F.col(f"hi{i}_a")) for i in range(n_axes)]
        within = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= epsilon * epsilon + ROOM
        pairs = joined.where(within & (F.col("of_a") <= F.col("of_b"))).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    return pairs


class IntervalJoin:
    """Links within a set of unit vectors in grid order, or between two parts of it."""

    def __init__(self, rows: np.ndarray, at: np.ndarray, weights: np.ndarray, threshold: float, epsilon: float):
        self.rows, self.at, self.weights = rows, at, weights
        self.threshold, self.reach = threshold, epsilon * epsilon + ROOM
        self.links = np.zeros(len(rows), np.int64)
        self.parent = np.arange(len(rows))

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        self.parent[nodes] = found
        return found

    def join(self, a: slice, b: slice) -> None:
        """Count and connect all links between two intervals, equal or apart."""
        one, two = self.at[a], self.at[b]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
        if gap @ gap > self.reach:
            return
        if max(len(one), len(two)) <= BLOCK:
            self.compare(a, b)
            return
        if a == b:
            middle = (a.start + a.stop) // 2
            low, high = slice(a.start, middle), slice(middle, a.stop)
            for pair in ((low, low), (low, high), (high, high)):
                self.join(*pair)
            return
        long, other = (a, b) if len(one) >= len(two) else (b, a)
        middle = (long.start + long.stop) // 2
        self.join(slice(long.start, middle), other)
        self.join(slice(middle, long.stop), other)

    def compare(self, a: slice, b: slice) -> None:
        alike = self.rows[a] @ self.rows[b].T >= self.threshold
        if a == b:
            np.fill_diagonal(alike, False)
        if not alike.any():
            return
        self.links[a] += alike @ self.weights[b]
        if a != b:
            self.links[b] += alike.T @ self.weights[a]
        one, two = np.arange(a.start, a.stop), np.arange(b.start, b.stop)
        while True:
            # Each node that still has a link into another component takes one; components at least halve.
            left, right = self.roots(one), self.roots(two)
            apart = alike & (left[:, None] != right)
            rows = np.flatnonzero(apart.any(axis=1))
            if not len(rows):
                return
            for x, y in zip(one[rows], two[apart[rows].argmax(axis=1)], strict=True):
                x, y = self.root(x), self.root(y)
                self.parent[max(x, y)] = min(x, y)

    def root(self, node: int) -> int:
        while self.parent[node] != node:
            node = self.parent[node]
        return node


def tile_links(tiled: DataFrame, pairs: DataFrame, threshold: float, epsilon: float, kind: str) -> DataFrame:
    """(``node``, ``links``, ``root``) per pair of tiles and node with links there: the vectors linked with, and the name of a node connected with it."""

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        at = np.array(table["at"].to_pylist())
        order = np.lexsort([*np.floor(at / epsilon).T[::-1], side])
        rows = unit_rows(table["packed"].to_pylist(), kind)[order]
        found = IntervalJoin(rows, at[order], table["weight"].to_numpy()[order], threshold, epsilon)
        split, end = int(np.count_nonzero(side == 0)), len(order)
        if split == end:
            found.join(slice(0, end), slice(0, end))
        elif split:
            found.join(slice(0, split), slice(split, end))
        linked = np.flatnonzero(found.links)
        names = table["node"].take(pa.array(order))
        roots = names.take(pa.array(found.roots(linked)))
        return pa.table({"node": names.take(pa.array(linked)), "links": found.links[linked], "root": roots})

    one = tiled.join(pairs, tiled["tile"] == pairs["a"]).withColumn("side", F.lit(0))
    two = tiled.join(pairs.where("a != b"), tiled["tile"] == pairs["b"]).withColumn("side", F.lit(1))
    both = one.unionByName(two).select("a", "b", "side", "node", "packed", "weight", "at")
    return both.groupBy("a", "b").applyInArrow(run, "node binary, links long, root binary")


def vector_copies(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more,
    copies included; ``component_id`` is the smallest id reachable by such links.
    A vector that is NULL, empty, zero, or holds a NULL, a NaN or an infinity is
    alone, and so are vectors of different lengths to each other. ``threshold``
    lies above 0. Rows with a NULL id take part, but name no component unless
    they are alone.
    """
    kind = "<f4" if isinstance(vectors.schema[embedding].dataType.elementType, FloatType) else "<f8"
    epsilon = math.sqrt(2 - 2 * threshold)
    named = stored(named_vectors(vectors, vec_id, embedding, kind), "vectors")
    nodes = named.where("node IS NOT NULL").groupBy("node", "size").agg(
        F.count(F.lit(1)).alias("weight"), F.min("id").alias("first"), F.first("packed").alias("packed")
    )
    nodes = stored(nodes, "nodes")
    found = []
    for (size,) in nodes.select("size").distinct().collect():
        alike = nodes.where(F.col("size") == size)
        axes = principal_axes(alike, kind)
        tiled = tiles_of(alike, axes, epsilon, kind)
        found.append(stored(tile_links(tiled, near_tiles(tiled, axes.shape[1], epsilon), threshold, epsilon, kind), "linked"))
    per_node = nodes.select("node", "weight", "first")
    if found:
        linked = found[0]
        for more in found[1:]:
            linked = linked.union(more)
        groups = connected_groups(linked.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
        per_node = per_node.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        per_node = per_node.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    else:
        per_node = per_node.withColumns({"links": F.lit(0).cast("long"), "group": F.col("node")})
    per_node = stored(per_node, "linked-nodes")
    lowest = per_node.groupBy("group").agg(F.min("first").alias("component_id"))
    per_node = per_node.join(lowest, "group").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return named.select(F.col("id").alias(vec_id), "node").join(per_node, "node", "left").select(
        vec_id, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", vec_id).alias("component_id")
    )
