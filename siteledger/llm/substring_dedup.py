"""Repeated passages removed from all documents but the first.

Names stand for runs of words. Round by round, two neighbouring names become
the name of a run twice as long; a name depends on the words alone, so equal
passages get equal names wherever they are, without a lookup table. The name of
a window of any length comes from two overlapping runs. Windows are then dealt
out by name, each name learns the first document that has it, and later
documents drop the words that such windows cover.

Names travel packed in arrays, not as rows. A task settles repeats among its
own documents first, so a passage held by a third of the corpus sends one name
per group of documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import spaced_words

WINDOW = 13
#: Characters of text named together, and dealt to one task of the last step.
GROUP_CHARS = 8_000_000
#: Window names compared in one task, about.
BUCKET_NAMES = 2_000_000
#: Distinct words a task remembers before it starts afresh.
CACHED_WORDS = 500_000
LAST = np.iinfo(np.int64).max


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for two, order mattering."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Namer:
    """Names of the words and windows of texts that lie end to end."""

    def __init__(self, window: int):
        self.window = window
        self.known: dict[bytes, int] = {}

    def word_names(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
        return np.array([known[w] for w in words], np.uint64)

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, text, name) of every window, in order; none runs over two texts."""
        sizes = np.array([len(t) for t in texts], int)
        names = np.concatenate([np.empty(0, np.uint64), *(self.word_names(t) for t in texts)])
        width = 1
        while 2 * width <= self.window:
            names = mix(names[: max(0, len(names) - width)], names[width:])
            width *= 2
        if (rest := self.window - width) and len(names):
            names = mix(names[: max(0, len(names) - rest)], names[rest:])
        each = np.maximum(sizes - self.window + 1, 0)
        text = np.repeat(np.arange(len(texts)), each)
        first = np.repeat(np.cumsum(sizes) - sizes, each)
        start = first + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
        return start, text, names[start]


def first_holder(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each (name, document), the smallest document with that name."""
    order = np.argsort(names, kind="stable")
    starts = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))[: len(names)]
    least = np.minimum.reduceat(docs[order], starts) if len(names) else docs
    out = np.empty_like(docs)
    out[order] = np.repeat(least, np.diff(starts, append=len(names)))
    return out


def packed(kind: int, key: np.ndarray, names: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """A row for each key, with its names and documents as packed arrays."""
    order = np.lexsort((docs, key))
    key, names, docs = key[order], names[order], docs[order]
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)) if len(key) else np.empty(0, int)
    starts = np.append(0, ends[:-1])[: len(ends)]
    rows = [(int(key[a]), names[a:b].tobytes(), docs[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    columns = [[kind] * len(rows), *([r[i] for r in rows] for i in range(3))]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["kind", "key", "names", "docs"])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64),
        np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64),
    )


PACKED = "kind long, key long, names binary, docs binary"
ASKED, REPEATED = 0, 1


def prime_above(n: int) -> int:
    while any(n % d == 0 for d in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def repeated_windows(docs: DataFrame, window: int, buckets: int, groups: int) -> DataFrame:
    """Names of windows that an earlier document has too, packed by ``key``, the group (id modulo ``groups``) of the later one.

    ``docs`` has ``_doc`` and ``_text``.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        namer = Namer(window)

        def settle(texts: list[list[bytes]], ids: list[int]) -> Iterator[pa.RecordBatch]:
            _, text, names = namer.windows(texts)
            docs = np.array(ids, np.int64)[text]
            later = first_holder(names, docs) < docs
            yield packed(REPEATED, docs[later] % groups, names[later], docs[later])
            names, docs = names[~later], docs[~later]
            yield packed(ASKED, (names % np.uint64(buckets)).astype(np.int64), names, docs)

        texts, ids, size = [], [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts.append(spaced_words(value.as_py()))
                ids.append(doc)
                size += sum(map(len, texts[-1]))
                if size > GROUP_CHARS:
                    yield from settle(texts, ids)
                    texts, ids, size = [], [], 0
        yield from settle(texts, ids)

    def answer(table: pa.Table) -> pa.Table:
        kinds = table["kind"].to_numpy()
        names, docs = unpack(table.filter(pa.array(kinds == ASKED)))
        later = first_holder(names, docs) < docs
        found = packed(REPEATED, docs[later] % groups, names[later], docs[later])
        return pa.concat_tables([table.filter(pa.array(kinds == REPEATED)), pa.Table.from_batches([found])])

    # Repeats settled by the asking task pass through the answering one.
    dealt = docs.mapInArrow(ask, PACKED).withColumn("_to", F.pmod("key", F.lit(buckets)))
    return dealt.groupBy("_to").applyInArrow(lambda t: answer(t.drop_columns("_to")), PACKED).select("key", "names", "docs")


def drop_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if a window of ``window`` words over it also starts in a
    document with a smaller id, judged on the texts as they came. Words are
    runs of characters other than ASCII white space. Ids are whole numbers;
    rows that share one are one document, rows without one come last. A NULL
    text has no words, and a text shorter than a window loses none.
    """
    source = docs.select(
        docs[doc].cast("long").alias("_id"),
        F.coalesce(docs[doc].cast("long"), F.lit(int(LAST))).alias("_doc"),
        docs[text].cast("string").alias("_text"),
    )
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = prime_above(max(2, math.ceil(chars / 6 / BUCKET_NAMES)))
    groups = prime_above(max(2, math.ceil(chars / GROUP_CHARS)))
    repeats = repeated_windows(source.select("_doc", "_text"), window, buckets, groups)

    def clean(texts: pa.Table, found: pa.Table) -> pa.Table:
        words = [spaced_words(t) for t in texts["_text"].to_pylist()]
        start, text, names = Namer(window).windows(words)
        ids = texts["_doc"].to_numpy()
        repeated, holders = unpack(found)
        own = mix(names, ids[text].astype(np.uint64)) if len(names) else names
        hit = start[np.isin(own, mix(repeated, holders.astype(np.uint64)))]
        marks = np.zeros(sum(map(len, words)) + 1, int)
        np.add.at(marks, hit, 1)
        np.add.at(marks, hit + window, -1)
        stays = np.cumsum(marks)[:-1] == 0
        kept, removed, at = [], [], 0
        for ws in words:
            mask = stays[at : at + len(ws)]
            at += len(ws)
            removed.append(len(ws) - int(mask.sum()))
            kept.append(b" ".join(w for w, m in zip(ws, mask.tolist(), strict=True) if m) if removed[-1] else b" ".join(ws))
        columns = [texts["_id"], pa.array([len(w) for w in words]), pa.array(removed, pa.int64())]
        return pa.table([*columns, pa.array(kept, pa.binary()).cast(pa.string())], [doc, "n_words", "n_removed", "kept"])

    grouped = source.withColumn("key", F.pmod("_doc", F.lit(groups))).groupBy("key")
    schema = f"`{doc}` long, n_words long, n_removed long, kept string"
    return grouped.cogroup(repeats.groupBy("key")).applyInArrow(clean, schema)
