"""Near copies by word n-grams: MinHash banding, then a check on the full sets.

Each text becomes the set of its five-word runs. Band and row counts are chosen
so that two sets at the threshold share a band with the wanted probability;
texts that share one are compared on all their n-grams. Texts with equal sets
are one item throughout, however many copies there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.groups import facing_blocks, link_buckets
from siteledger.llm.texts import folded_words, stored

WORDS = 5
THRESHOLD = 0.8
#: Chance that a pair at the threshold shares a band.
RECALL = 0.995
#: Most hash functions to spend on it.
HASHES = 128
#: Distinct words a task remembers before it starts afresh.
CACHED_WORDS = 500_000
#: Texts of a class that are compared with as many others at a time.
BLOCK = 64


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): as many rows as ``hashes`` allow, since more rows let fewer unlike pairs through."""
    best = (1, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes of a text's word runs, and the MinHash bands of such a set."""

    def __init__(self, words: int, bands: int, rows: int):
        self.words, self.bands, self.rows = words, bands, rows
        draw = np.random.default_rng(1).integers(1, 2**63, (2, bands * rows), np.uint64)
        self.factors, self.shifts = draw[0] | np.uint64(1), draw[1]
        self.weights = self.factors[:rows] * np.uint64(2) + np.uint64(1)
        self.known: dict[bytes, int] = {}

    def word_hashes(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
        return np.array([known[w] for w in words], np.uint64)

    def shingles(self, words: list[bytes]) -> np.ndarray:
        """Sorted distinct hashes of all runs; a text with fewer words than a run is one run."""
        hashes = self.word_hashes(words)
        width = min(self.words, len(hashes))
        runs = np.zeros(len(hashes) - width + 1 if width else 0, np.uint64)
        for i in range(width):
            runs = mix(runs + hashes[i : i + len(runs)])
        return np.unique(runs)

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        least = np.full(self.bands * self.rows, np.iinfo(np.uint64).max)
        for i in range(0, len(shingles), 2048):
            values = shingles[i : i + 2048, None] * self.factors + self.shifts
            least = np.minimum(least, values.min(axis=0))
        bands = (mix(least).reshape(self.bands, self.rows) * self.weights).sum(axis=1, dtype=np.uint64)
        return mix(bands + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, doc: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per row: ``doc``, ``node`` (a hash of the set, 0 for an empty one), ``bands`` and ``grams`` (packed, 32 bits each)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words, bands, rows)
        for batch in batches:
            nodes, buckets, grams = [], [], []
            for value in batch.column(1):
                found = shingler.shingles(folded_words(value.as_py()))
                nodes.append(int.from_bytes(hashlib.blake2b(found, digest_size=8).digest(), "little", signed=True) if len(found) else 0)
                buckets.append(shingler.band_hashes(found))
                grams.append(np.unique((found >> np.uint64(32)).astype(np.uint32)).tobytes())
            arrays = [pa.array(nodes, pa.int64()), pa.array(buckets, pa.list_(pa.int64())), pa.array(grams, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [doc, "node", "bands", "grams"])

    kind = docs.schema[doc].dataType.simpleString()
    ddl = f"`{doc}` {kind}, node long, bands array<long>, grams binary"
    return docs.select(doc, docs[text].cast("string").alias("_text")).mapInArrow(run, ddl)


def similar_sets(pairs: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose packed sets ``ca`` and ``cb`` have a Jaccard similarity of ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                one, two = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
                least = threshold / (1 + threshold) * (len(one) + len(two)) - 1e-9
                keep.append(min(len(one), len(two)) >= least and len(np.intersect1d(one, two, assume_unique=True)) >= least)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "ca", "cb").mapInArrow(run, "a long, b long")


def alike_in_blocks(one: list[np.ndarray], two: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each set of ``one`` and each of ``two`` have a Jaccard similarity of ``threshold``."""
    sizes = np.array([len(x) for x in (*one, *two)])
    _, column, counts = np.unique(np.concatenate([*one, *two]), return_inverse=True, return_counts=True)
    shared = counts > 1
    held = np.zeros((len(sizes), np.count_nonzero(shared)), np.float32)
    keep = shared[column]
    held[np.repeat(np.arange(len(sizes)), sizes)[keep], (np.cumsum(shared) - 1)[column[keep]]] = 1
    common = held[: len(one)] @ held[len(one) :].T
    return common >= threshold / (1 + threshold) * (sizes[: len(one), None] + sizes[len(one) :]) - 1e-9


def join_alike(blocks: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all alike nodes of every two ``blocks``: one per node at most, however many are alike."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *sides in zip(*batch.columns, strict=True):
                held = [side.as_py() for side in (sides[:1] if same.as_py() else sides)]
                items = [x for side in held for x in side]
                if len({x["group"] for x in items}) == 1:
                    continue
                grams = [[np.frombuffer(x["content"], np.uint32) for x in side] for side in held]
                found = alike_in_blocks(grams[0], grams[-1], threshold)
                linked = np.eye(len(items), dtype=bool)
                linked[: len(held[0]), -len(held[-1]) :] |= found
                linked |= linked.T
                first, last = linked.argmax(axis=1), None
                while not np.array_equal(first, last):
                    first, last = np.where(linked, first, len(items)).min(axis=1), first
                nodes = np.array([x["node"] for x in items], np.int64)
                later = first != np.arange(len(items))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[first[later]]), pa.array(nodes[later])], ["a", "b"])

    return blocks.mapInArrow(run, "a long, b long")


def count_alike(sets: DataFrame, threshold: float) -> DataFrame:
    """(``node``, ``others``): how many nodes of its ``group`` each of ``sets`` (``group``, ``node``, ``grams``) is alike with.

    All pairs of a group are compared, a block of nodes with a block at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *sides in zip(*batch.columns, strict=True):
                nodes = [[x["node"] for x in side.as_py()] for side in sides]
                grams = [[np.frombuffer(x["grams"], np.uint32) for x in side.as_py()] for side in sides]
                alike = alike_in_blocks(*grams, threshold)
                found = alike.sum(axis=1) - 1 if same.as_py() else np.concatenate([alike.sum(axis=1), alike.sum(axis=0)])
                named = nodes[0] if same.as_py() else nodes[0] + nodes[1]
                yield pa.RecordBatch.from_arrays([pa.array(named, pa.int64()), pa.array(found, pa.int64())], ["node", "others"])

    counted = facing_blocks(sets, "group", ["node", "grams"], BLOCK).mapInArrow(run, "node long, others long")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def near_copies(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", words: int = WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """One row per row of ``docs``: ``doc``, ``class_id``, ``n_links``.

    ``class_id`` is the smallest id among the texts linked with this one,
    directly or through others; ``n_links`` counts its copies and all
    other texts of the class that are alike with it. Case, punctuation and white
    space don't count. A text without words (NULL too) is alone, as its own
    class. Rows with a NULL id take part; a class of only such rows has a NULL
    class id.
    """
    bands, rows = choose_bands(threshold)
    found = stored(shingle_sets(docs, doc, text, words, bands, rows), "ngrams")
    members = found.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = []

    def fetch(nodes: DataFrame) -> DataFrame:
        # Copies meet task by task, so a text with many copies arrives once per task.
        grams = found.select("node", F.col("grams").alias("content")).join(nodes, "node", "left_semi").distinct()
        shared.append(stored(grams, "grams", large=True))
        return shared[0]

    groups = link_buckets(members, fetch, lambda pairs: similar_sets(pairs, threshold), lambda blocks: join_alike(blocks, threshold))
    copies = found.where("node != 0").groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min(doc).alias("first"))
    degree = count_alike(shared[0].withColumnRenamed("content", "grams").join(groups, "node"), threshold)
    classes = copies.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    lowest = classes.groupBy("group").agg(F.min("first").alias("class_id"))
    per_node = classes.join(lowest, "group").join(degree, "node", "left").select(
        "node", "class_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    return found.select(doc, "node").join(per_node, "node", "left").select(
        doc,
        F.when(F.col("node") == 0, F.col(doc)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
