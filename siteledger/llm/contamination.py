"""Benchmark texts found in a corpus through a positional inverted index.

Each document's postings (test word, then its positions) are stored once. For
every window of a test text the words are ranked by how often they occur in the
corpus; the positions of its rarest word give candidate starts, which the other
words' positions must confirm at their own offsets. The index is partitioned by
document, so a phrase held by a third of the corpus is still found task by task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import folded_words, stored

#: Words in a window of a test text.
WINDOW = 10
#: Words either side of a window's rarest word that a proximity match may use.
REACH = 15
#: Windows searched in one pass, which bounds what is sent to each task; more windows take more passes.
BLOCK_WINDOWS = 200_000


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of the test texts: ``words`` (joined by a space) and ``items``, the ids that hold it.

    A text of fewer words than a window is one window; a text without words has none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = folded_words(value)
                found = {b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} - {b""}
                yield pa.RecordBatch.from_pydict(
                    {"item": pa.array([name] * len(found), pa.string()), "words": pa.array(list(found), pa.binary())}
                )

    rows = items.select(F.coalesce(items[item].cast("string"), F.lit("")), text).mapInArrow(run, "item string, words binary")
    return rows.groupBy("words").agg(F.collect_set("item").alias("items"))


@dataclass(frozen=True)
class Search:
    """Windows ready to be matched; a window's words are numbers in ``vocabulary``, rarest first.

    ``terms`` and ``offsets`` have a row per window, padded with -1; ``first``
    has where the windows of each rarest word begin (rows are sorted by it).
    """

    items: list[list[str]]
    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def plan_search(windows: list[tuple[bytes, list[str]]], vocabulary: dict[bytes, int], counts: np.ndarray) -> Search:
    width = max(w.count(b" ") + 1 for w, _ in windows)
    terms = np.full((len(windows), width), -1)
    offsets = np.zeros((len(windows), width), int)
    for row, (window, _) in enumerate(windows):
        ids = np.array([vocabulary[w] for w in window.split(b" ")])
        by_rarity = np.lexsort((ids, counts[ids]))
        terms[row, : len(ids)], offsets[row, : len(ids)] = ids[by_rarity], by_rarity
    order = np.argsort(terms[:, 0], kind="stable")
    terms, offsets = terms[order], offsets[order]
    first = np.searchsorted(terms[:, 0], np.arange(len(vocabulary) + 1))
    return Search([windows[i][1] for i in order], terms, offsets, (terms >= 0).sum(axis=1), first)


def match_document(n_words: int, tokens: np.ndarray, positions: np.ndarray, search: Search) -> tuple:
    """(hit word positions, rows of windows found, rows of windows found nearby) for one document's postings."""
    per_token = search.first[tokens + 1] - search.first[tokens]
    rare = per_token > 0
    none = np.empty(0, int)
    if not rare.any():
        return none, none, none
    # One candidate for each position of a rarest word and each of its windows.
    repeats = per_token[rare]
    at = np.repeat(positions[rare], repeats)
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    rows = np.repeat(search.first[tokens[rare]], repeats) + within
    sequence = np.full(n_words + 2 * REACH, -2)
    sequence[positions + REACH] = tokens
    starts = at - search.offsets[rows, 0]
    exact = np.flatnonzero((starts >= 0) & (starts + search.lengths[rows] <= n_words))
    near = np.arange(len(rows))
    for k in range(1, search.terms.shape[1]):
        term, offset = search.terms[rows, k], search.offsets[rows, k]
        exact = exact[(term[exact] < 0) | (sequence[starts[exact] + offset[exact] + REACH] == term[exact])]
        if len(near):
            around = sequence[at[near, None] + np.arange(2 * REACH + 1)]
            near = near[(term[near] < 0) | (around == term[near, None]).any(axis=1)]
    hit = np.zeros(n_words + 1, int)
    np.add.at(hit, starts[exact], 1)
    np.add.at(hit, starts[exact] + search.lengths[rows[exact]], -1)
    return np.flatnonzero(np.cumsum(hit)[:-1]), np.unique(rows[exact]), np.unique(rows[near])


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index: per row of ``docs`` its words' count and the postings of ``vocabulary``.

    ``tokens`` and ``positions`` are packed 32-bit integers of equal length,
    sorted by token, then position. ``text_key`` tells rows of one id apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for value in batch.column(1):
                words = folded_words(value.as_py())
                ids = np.array([number(w, -1) for w in words], np.int32)
                positions = np.flatnonzero(ids >= 0).astype(np.int32)
                order = np.argsort(ids[positions], kind="stable")
                columns[0].append(len(words))
                columns[1].append(hashlib.md5(b" ".join(words)).digest())
                columns[2].append(ids[positions][order].tobytes())
                columns[3].append(positions[order].tobytes())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), *[pa.binary()] * 3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [doc, "n_words", "text_key", "tokens", "positions"])

    kind = docs.schema[doc].dataType.simpleString()
    ddl = f"`{doc}` {kind}, n_words long, text_key binary, tokens binary, positions binary"
    return docs.select(doc, docs[text].cast("string").alias("_text")).mapInArrow(run, ddl)


def token_counts(index: DataFrame, size: int) -> np.ndarray:
    """Occurrences of each of ``size`` tokens in the whole corpus."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, int)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])

    counts = np.zeros(size, int)
    for r in index.select("tokens").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[r["token"]] = r["n"]
    return counts


def search_index(index: DataFrame, search: Search, doc: str = "doc_id") -> DataFrame:
    """Per row of ``index``: ``hits`` (word positions inside a window), ``items`` and ``near_items``."""
    shared = index.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value

        def names(rows: np.ndarray) -> list[str]:
            return sorted({i for r in rows for i in search.items[r]})

        for batch in batches:
            found = []
            for n, tokens, positions in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4)), strict=True):
                hits, exact, near = match_document(n, np.frombuffer(tokens, np.int32), np.frombuffer(positions, np.int32), search)
                found.append((hits, names(exact), names(near)))
            kinds = (pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()))
            arrays = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *arrays], [doc, "n_words", "text_key", "hits", "items", "near_items"])

    kind = index.schema[doc].dataType.simpleString()
    ddl = f"`{doc}` {kind}, n_words long, text_key binary, hits array<long>, items array<string>, near_items array<string>"
    return index.mapInArrow(run, ddl)


def find_contamination(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc``, ``n_words``, ``hits``, ``items``, ``near_items``.

    ``hits`` has the positions of the document's words inside any occurrence of
    a test window, ``items`` the sorted ids (as text) of the test texts whose
    windows occur word for word, ``near_items`` those with a window all of
    whose words lie within REACH words of its rarest one. A NULL text has no
    words; without test texts nothing is hit.
    """
    windows = stored(item_windows(items, item, text), "windows")
    n_blocks = math.ceil(windows.count() / BLOCK_WINDOWS)
    if not n_blocks:
        nothing = F.array().cast("array<string>")
        empty = index_documents(docs, {}, doc, text)
        return empty.select(doc, "n_words", F.array().cast("array<long>").alias("hits"), nothing.alias("items"), nothing.alias("near_items"))
    parts = []
    for block in range(n_blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == block).collect()
        found = [(bytes(r["words"]), r["items"]) for r in rows]
        vocabulary = {w: i for i, w in enumerate(sorted({w for window, _ in found for w in window.split(b" ")}))}
        if found:
            index = stored(index_documents(docs, vocabulary, doc, text), "postings")
            parts.append(search_index(index, plan_search(found, vocabulary, token_counts(index, len(vocabulary))), doc))
    if len(parts) == 1:
        return parts[0].drop("text_key")
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)

    def merged(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    # Rows with one id and one text are equal, so they are merged and then repeated.
    whole = together.groupBy(doc, "text_key", "n_words").agg(
        merged("hits"), merged("items"), merged("near_items"), (F.count(F.lit(1)) / len(parts)).cast("int").alias("_copies")
    )
    return whole.select(doc, "n_words", "hits", "items", "near_items", F.explode(F.sequence(F.lit(1), "_copies"))).drop("col")
