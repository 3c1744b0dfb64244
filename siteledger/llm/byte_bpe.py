"""Byte-level BPE by merge replay over a vocabulary of distinct pieces.

Most pieces of a corpus repeat, so merges are applied to distinct pieces, not
to running text. All new pieces of a group of texts lie end to end as single bytes; an
index from each mergeable pair's rank to its positions is worked off in rank
order, and a merge touches its two neighbours only. Texts are then assembled
from the pieces' ids.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Splits a text into pieces that are encoded separately. ``L``, ``N`` and ``S`` stand for all letters, numbers and
#: white space of Unicode.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"""
#: Unicode's White_Space characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Distinct pieces a task remembers before it starts afresh.
CACHED_PIECES = 400_000
#: Characters of text whose new pieces are merged together.
GROUP_CHARS = 4_000_000
#: Pieces whose merges are replayed side by side, so that their arrays stay in the processor's cache.
MERGED_TOGETHER = 20_000
#: Bytes beyond which a piece is merged on its own.
LONG_PIECE = 300
NO_MERGE = np.int32(2**31 - 1)


@cache
def split_pattern(last: int) -> re.Pattern:
    """PATTERN with its classes spelt out as ranges of code points up to ``last``."""
    classes = {"S": SPACE}
    for name in "LN":
        at = [i for i in range(last + 1) if unicodedata.category(chr(i))[0] == name]
        starts = [i for i, before in zip(at, [-2, *at], strict=False) if i != before + 1]
        ends = [i for i, after in zip(at, [*at[1:], -1], strict=True) if after != i + 1]
        classes[name] = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))
    return re.compile(re.sub("[LNS]", lambda m: classes[m[0]], PATTERN))


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text``, which are encoded separately.

    Characters up to U+FFFF, which most texts keep to, are looked up in one
    step; texts with others take the slower full classes.
    """
    within = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return split_pattern(0xFFFF if within else sys.maxunicode).findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank a line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


@dataclass(frozen=True)
class Merges:
    """Every pair of tokens that can merge: ``pairs`` (left id << 32 | right id, sorted) and the ids they become."""

    ranks: dict[bytes, int]
    single: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, which is also the merged token's id; NO_MERGE for other pairs."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NO_MERGE)


def read_merges(path: str) -> Merges:
    ranks = read_ranks(path)
    found = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                found[left << 32 | right] = rank
    pairs = np.array(sorted(found), np.int64)
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return Merges(ranks, single, pairs, np.array([found[p] for p in pairs.tolist()], np.int32))


def replay_merges(pieces: list[bytes], merges: Merges) -> list[np.ndarray]:
    """Token ids of each of ``pieces``, all merged side by side.

    ``rank`` is the index from positions to the merge possible there. In every
    step each piece applies its lowest-ranked merge, the leftmost if several,
    and only the two pairs it touches are looked up again. Finished pieces
    leave the arrays.
    """
    out: list[np.ndarray] = [np.empty(0, np.int32)] * len(pieces)
    short = [i for i, p in enumerate(pieces) if 0 < len(p) <= LONG_PIECE]
    for i, piece in enumerate(pieces):
        if len(piece) > LONG_PIECE:
            out[i] = merge_long_piece(piece, merges.ranks)
    if not short:
        return out
    ids = merges.single[np.frombuffer(b"".join([pieces[i] for i in short]), np.uint8)]
    piece = np.repeat(np.arange(len(short), dtype=np.int32), [len(pieces[i]) for i in short])
    rank = np.full(len(ids), NO_MERGE)
    inner = np.flatnonzero(piece[:-1] == piece[1:])
    rank[inner] = merges.of(ids[inner], ids[inner + 1])
    done_ids, done_piece = [], []
    while len(ids):
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        lowest = np.minimum.reduceat(rank, starts)
        sizes = np.diff(starts, append=len(ids))
        lowest = np.repeat(lowest, sizes)
        over = lowest == NO_MERGE
        done_ids.append(ids[over])
        done_piece.append(piece[over])
        at = np.flatnonzero((rank == lowest) & ~over)
        at = at[np.diff(piece[at], prepend=-1) != 0]
        ids[at] = rank[at]
        stays = ~over
        stays[at + 1] = False
        place = np.cumsum(stays) - 1
        ids, piece, rank, at = ids[stays], piece[stays], rank[stays], place[at]
        if not len(ids):
            break
        touched = np.concatenate([at, at[at > 0] - 1])
        rank[touched] = NO_MERGE
        touched = touched[touched + 1 < len(ids)]
        touched = touched[piece[touched] == piece[touched + 1]]
        rank[touched] = merges.of(ids[touched], ids[touched + 1])
    ids, piece = np.concatenate(done_ids), np.concatenate(done_piece)
    ids = ids[np.argsort(piece, kind="stable")]
    ends = np.cumsum(np.bincount(piece, minlength=len(short))).tolist()
    start = 0
    for i, end in zip(short, ends, strict=True):
        out[i] = ids[start:end]
        start = end
    return out


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> np.ndarray:
    """Token ids of one piece of any length, in time close to its length.

    ``index`` is a heap of (rank, position) for every pair that can merge; an
    entry whose pair has changed meanwhile is skipped.
    """
    tokens = [piece[i : i + 1] for i in range(len(piece))]
    after = list(range(1, len(tokens) + 1))
    before = list(range(-1, len(tokens) - 1))
    gone = bytearray(len(tokens))

    def rank_at(i: int) -> int | None:
        return ranks.get(tokens[i] + tokens[after[i]]) if 0 <= i and after[i] < len(tokens) else None

    index = [(rank, i) for i in range(len(tokens)) if (rank := rank_at(i)) is not None]
    heapq.heapify(index)
    while index:
        rank, i = heapq.heappop(index)
        if gone[i] or rank_at(i) != rank:
            continue
        right = after[i]
        tokens[i] += tokens[right]
        gone[right] = 1
        after[i] = after[right]
        if after[right] < len(tokens):
            before[after[right]] = i
        for touched in (before[i], i):
            if (new := rank_at(touched)) is not None:
                heapq.heappush(index, (new, touched))
    return np.array([ranks[t] for i, t in enumerate(tokens) if not gone[i]], np.int32)


def _groups(column: pa.Array) -> Iterator[list[str]]:
    """Whole texts, in groups of about GROUP_CHARS characters."""
    group, size = [], 0
    for value in column:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    Text that spells a special token is ordinary text. A NULL text counts as
    empty and has no ids. ``ranks_path`` is read on the machine that plans the
    job; its ranks (a vocabulary of fixed size) are sent to the tasks.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_merges(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            packed: list[bytes] = []
            for texts in _groups(batch.column(1)):
                if len(known) > CACHED_PIECES:
                    known = {}
                texts = [split_pieces(x) for x in texts]
                new = list(set().union(*(set(x).difference(known) for x in texts)))
                for start in range(0, len(new), MERGED_TOGETHER):
                    some = new[start : start + MERGED_TOGETHER]
                    ids = replay_merges([p.encode() for p in some], merges.value)
                    known.update(zip(some, (x.astype("<u4").tobytes() for x in ids), strict=True))
                packed.extend(b"".join(map(known.__getitem__, x)) for x in texts)
            counts = pa.array([len(x) // 4 for x in packed], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(packed, pa.binary())], [doc, "n_tokens", "ids"])

    kind = docs.schema[doc].dataType.simpleString()
    return docs.select(doc, docs[text].alias("_text")).mapInArrow(run, f"`{doc}` {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its packed ``ids`` stand for; NULL ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    others = [c for c in encoded.columns if c != "decoded"]
    at = others.index(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*others, "decoded"])

    ddl = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.select(*others).mapInArrow(run, f"{ddl}, decoded binary")
