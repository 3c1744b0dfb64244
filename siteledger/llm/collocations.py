"""Phrases whose words stand together more often than their parts would suggest.

Only the longest windows are counted: each word starts one, with the words that
follow it as lead columns, padded with NULL at the end of a piece of text. The
counts of all shorter phrases are sums over the windows that begin with them,
which one ROLLUP adds up from the window counts.

Most windows of a large corpus are rare, and no phrase is more frequent than a
pair of neighbouring words in it. So pairs are counted first, by hash, and a
window is cut short, as if its piece ended there, before the first pair that is
too rare. A bitmap of fixed size tells which pairs are; one let through by
mistake costs some work and changes no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.texts import stored

#: Signs that end a piece of text; no phrase reaches across one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words of the longest phrases, and the occurrences that make a phrase a candidate.
LONGEST, LEAST = 3, 10
#: A phrase goes if a longer one accounts for this percentage of its occurrences.
COVERED = 50
#: Phrases kept per language, and the parts a language is ranked in first.
TOP, PARTS = 2000, 64
#: Scores are in millionths.
SCALE = 1_000_000
#: Bits of the bitmap of frequent pairs (16 MB).
SIEVE_BITS = 1 << 27
#: Words a task counts before it passes the counts on, and characters read at a time.
CHUNK_WORDS, CHUNK_CHARS = 1_000_000, 1_000_000

#: Lowers A-Z, and makes every break a line end and every gap a space.
_FOLD = bytes(10 if b in BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Numbers of a break and of the nothing between two gaps; words have higher ones.
BREAK, NOTHING = 0, 1


class Words(dict):
    """Numbers of the words seen so far."""

    def __init__(self):
        super().__init__({b"\n": BREAK, b"": NOTHING})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: str) -> np.ndarray:
        """Numbers of the words and breaks of ``text``, and a last break."""
        data, parts, start = text.encode().translate(_FOLD), [], 0
        while start < len(data):
            end = data.find(b" ", start + CHUNK_CHARS)
            end = len(data) if end < 0 else end
            signs = data[start:end].replace(b"\n", b" \n ").split(b" ")
            numbers = np.fromiter(map(self.__getitem__, signs), np.int64, len(signs))
            parts.append(numbers[numbers != NOTHING])
            start = end
        return np.concatenate([*parts, np.array([BREAK])])

    def pair_hashes(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """A hash per pair of word numbers that is the same in every task."""
        digests = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in self)
        hashes = np.frombuffer(digests, np.uint64)
        mixed = (hashes[one] ^ (hashes[one] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + hashes[two]
        return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def count_signs(docs: DataFrame, text: str, lang: str, count: Callable[..., pa.RecordBatch], ddl: str) -> DataFrame:
    """``count(words, signs, langs)`` of the texts, some at a time: word numbers, and for each the place of its language in the third argument's list."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), [], 0

        def counted() -> pa.RecordBatch:
            langs = sorted({name for name, _ in held})
            of = np.repeat([langs.index(name) for name, _ in held], [len(signs) for _, signs in held])
            return count(words, np.concatenate([signs for _, signs in held]), of, langs)

        for batch in batches:
            for name, value in zip(*batch.columns, strict=True):
                if value.is_valid:
                    held.append((name.as_py(), words.read(value.as_py())))
                    size += len(held[-1][1])
                if size > CHUNK_WORDS:
                    yield counted()
                    words, held, size = Words(), [], 0
        if held:
            yield counted()

    named = F.coalesce(docs[lang].cast("string"), F.lit("und"))
    return docs.select(named.alias("lang"), docs[text].cast("string").alias("text")).mapInArrow(run, ddl)


def frequent_pairs(docs: DataFrame, text: str, lang: str, least: int) -> np.ndarray:
    """Bitmap of the pairs of neighbouring words found ``least`` times or more, whatever the language."""

    def count(words: Words, signs: np.ndarray, of: np.ndarray, langs: list[str]) -> pa.RecordBatch:
        at = np.flatnonzero((signs[:-1] != BREAK) & (signs[1:] != BREAK))
        pairs, n = np.unique(words.pair_hashes(signs[at], signs[at + 1]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    pairs = count_signs(docs, text, lang, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.pmod("pair", F.lit(SIEVE_BITS))
    bytes_ = pairs.where(F.col("n") >= least).groupBy(F.shiftright(bit, 3).cast("int").alias("at"))
    set_ = bytes_.agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod(pair, {SIEVE_BITS}) % 8 as int))")).cast("short").alias("bits")).toArrow()
    bitmap = np.zeros(SIEVE_BITS // 8, np.uint8)
    bitmap[set_["at"].to_numpy()] = set_["bits"].to_numpy()
    return bitmap


def windows(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> DataFrame:
    """(``lang``, ``w1`` ... ``wN``, ``n``): counts of each word with those that follow it within its piece, NULL beyond or where no phrase can be frequent."""
    sieve = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, text, lang, least))
    names = [f"w{i}" for i in range(1, longest + 1)]

    def count(words: Words, signs: np.ndarray, of: np.ndarray, langs: list[str]) -> pa.RecordBatch:
        start = np.flatnonzero(signs != BREAK)
        bits = words.pair_hashes(signs[start], signs[start + 1]) % SIEVE_BITS
        joined = np.zeros(len(signs), bool)
        joined[start] = (signs[start + 1] != BREAK) & ((sieve.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1)
        # Windows get a number per level, so that any number of columns fits one key.
        columns, inside = [of[start], signs[start]], np.ones(len(start), bool)
        for i in range(1, longest):
            inside = inside & joined[np.minimum(start + i - 1, len(signs) - 1)]
            columns.append(np.where(inside, signs[np.minimum(start + i, len(signs) - 1)], 0))
        key = columns[0]
        for column in columns[1:]:
            _, first, key = np.unique(key * len(words) + column, return_index=True, return_inverse=True)
        spelt = pa.array([None, *list(words)[1:]], pa.binary()).cast(pa.string())
        arrays = [pa.array(langs, pa.string()).take(pa.array(of[start][first]))]
        arrays += [spelt.take(pa.array(column[first])) for column in columns[1:]]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(np.bincount(key).astype(np.int64))], ["lang", *names, "n"])

    return count_signs(docs, text, lang, count, f"lang string, {', '.join(f'{w} string' for w in names)}, n long")


def phrase_counts(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> DataFrame:
    """(``lang``, ``size``, ``phrase``, ``f``) of all phrases of up to ``longest`` words found ``least`` times, and ``size`` 0 for all words."""
    names = [f"w{i}" for i in range(1, longest + 1)]
    top = stored(windows(docs, text, lang, longest, least).groupBy("lang", *names).agg(F.sum("n").alias("f")), "windows")
    whole = top.where(F.col(names[-1]).isNotNull() & (F.col("f") >= least))
    whole = whole.select("lang", F.lit(longest).alias("size"), F.concat_ws(" ", *names).alias("phrase"), "f")
    # Each level of the rollup leaves out one more column at the end; a NULL that is left is padding.
    shorter = top.rollup("lang", *names[:-1]).agg(F.sum("f").alias("f"), F.grouping_id().alias("gone"))
    sized = shorter.where(F.col("lang").isNotNull()).withColumn("size", F.lit(longest - 1) - F.bit_count("gone"))
    complete = reduce(lambda c, n: c | ((F.col("size") == n) & F.col(f"w{n}").isNotNull()), range(1, longest), F.col("size") == 0)
    sized = sized.where(complete & ((F.col("size") == 0) | (F.col("f") >= least)))
    return whole.union(sized.select("lang", "size", F.concat_ws(" ", *names[:-1]).alias("phrase"), "f"))


def cut_scores(found: DataFrame) -> DataFrame:
    """(``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``) of each phrase of two words or more, at its lowest-scoring cut.

    The parts of a phrase are at least as frequent as itself, so ``found`` holds them all.
    """
    words = F.split("phrase", " ")
    cuts = found.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), words.alias("w"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"),
    )
    parts = found.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Counts of up to 13 digits keep every product within a 38-digit decimal.
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    exact = cuts.select("lang", "phrase", "a", "k", "l", "r", (a * a).cast("decimal(31,0)").alias("_aa"), (l * r).cast("decimal(32,0)").alias("_lr"))
    score = F.expr(f"(_aa * cast({SCALE} as decimal(7,0))) div _lr").cast("bigint")
    lowest = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(found: DataFrame, percent: int) -> DataFrame:
    """(``lang``, ``phrase``) of those that one longer phrase accounts for by ``percent`` or more."""
    words = F.split("phrase", " ")
    spans = found.where("size > 2").select("lang", "f", words.alias("w"), F.explode(F.expr("sequence(2, size - 1)")).alias("n"))
    spans = spans.select("lang", "f", "w", "n", F.explode(F.expr("sequence(1, size(w) - n + 1)")).alias("at"))
    inner = spans.select("lang", F.array_join(F.slice("w", F.col("at"), F.col("n")), " ").alias("phrase"), "f")
    most = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    both = most.join(found.where("size > 1").select("lang", "phrase", "f"), ["lang", "phrase"])
    return both.where(100 * F.col("longer") >= percent * F.col("f")).select("lang", "phrase")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    covered: int = COVERED,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest
    ``score`` (a * a over l * r, in millionths), ``n`` all words of the language.
    Only A-Z are lowered. A NULL text has no words, a NULL language is ``und``;
    repeated rows count each time. Ties in score go by count, then by phrase.
    """
    found = stored(phrase_counts(docs, text, lang, longest, least), "phrases", large=True)
    scored = cut_scores(found).join(covered_phrases(found, covered), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
