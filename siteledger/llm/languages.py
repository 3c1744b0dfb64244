"""Language identification of spans.

A word's script narrows its candidate languages; hashed character n-grams score
the word under each of them; Viterbi decoding with a penalty for switching then
labels every word, so mixed texts fall into spans. The text's language is the
one with the most letters.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import map_texts

#: Labelled documents the model is fitted on, about; fewer labelled documents are all used.
FIT_DOCS = 12_000
#: Hash buckets for n-grams, which bound the model whatever the corpus.
BUCKETS = 1 << 15
#: What a change of language costs, in log odds.
SWITCH = 12.0
#: A script belongs to a language that has this share of its letters in it.
SCRIPT_SHARE = 0.01
#: Distinct words a task remembers before it starts afresh, and how many it scores at once.
CACHED_WORDS, SCORED_WORDS = 400_000, 4096

#: Runs of letters. Number signs that are neither digits nor letters, such as ² and Ⅷ, count as word characters and are left out.
_NUMBERS = "".join(c for c in map(chr, range(0x80, 0x20000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{_NUMBERS}]+")

#: Maps each byte of Latin-1 text that is no letter to a space.
_LATIN = bytes(b if chr(b).isalpha() else 32 for b in range(256))
#: Whether each code point is a letter, as far as the number signs go.
_LETTER = np.array([chr(c).isalpha() for c in range(0x20000)])


def letter_runs(text: str) -> list[str]:
    """All matches of LETTERS, which is much slower on long texts."""
    try:
        return text.encode("latin-1").translate(_LATIN).decode("latin-1").split()
    except UnicodeEncodeError:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if codes.max() >= len(_LETTER):
            return LETTERS.findall(text)
        return np.where(_LETTER[codes], codes, np.uint32(32)).tobytes().decode("utf-32-le").split()


#: First code point of each Unicode range, and its script.
SCRIPTS = (
    (0x0, "latin"),
    (0x370, "greek"),
    (0x400, "cyrillic"),
    (0x530, "armenian"),
    (0x590, "hebrew"),
    (0x600, "arabic"),
    (0x900, "indic"),
    (0xE00, "thai"),
    (0xE80, "other"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
)
_STARTS = [s for s, _ in SCRIPTS]


def script(word: str) -> str:
    """Script of the word's first letter."""
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def buckets(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """(runs, starts) of ``words``, joined with their ends marked.

    ``runs`` holds four arrays with an entry per letter: hash buckets of the one-,
    two- and three-letter run from it, and of the word that it starts. BUCKETS
    stands where there is no such run. ``starts`` is each word's first entry.
    """
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum([0, *map(len, marked[:-1])])
    whole = np.full(len(codes), BUCKETS)
    whole[starts] = [zlib.crc32(w.encode()) % BUCKETS for w in words]
    runs, hashes, inside = [], np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for i in range(3):
        hashes = (hashes + np.roll(codes, -i) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        runs.append(np.where(inside, (hashes >> np.uint64(32)).astype(int) % BUCKETS, BUCKETS))
        inside = inside & (np.roll(codes, -i) != ord(">"))
    return [*runs, whole], starts


@dataclass(frozen=True)
class Model:
    """``weights``: log probability of each bucket by language, and a row of zeros; ``scripts``: languages (by position) of each script."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, list[int]]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word, log odds of each language against the best one; languages of other scripts are far off."""
        runs, starts = buckets(words)
        sums = sum(np.add.reduceat(self.weights[r], starts, axis=0) for r in runs)
        sizes = sum(np.add.reduceat(r < BUCKETS, starts, dtype=int) for r in runs)
        known = list(self.scripts)
        usual = np.zeros((len(known) + 1, len(self.languages)), bool)
        for i, name in enumerate(known):
            usual[i, self.scripts[name]] = True
        position = {name: i for i, name in enumerate(known)}
        usual = usual[[position.get(script(w), -1) for w in words]]
        scores = np.where(usual, sums * (2 / sizes[:, None]), -np.inf)
        best = scores.max(axis=1, keepdims=True)
        return np.where(np.isfinite(best), np.maximum(scores - np.where(np.isfinite(best), best, 0), -20), 0).astype(np.float32)


def fit_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Model from rows with a text and a language; rows without either are left out.

    Counts are summed by Spark; what reaches the driver is one number per
    language and bucket at most.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[name].update(letter_runs(value.lower()))
        for name, seen in words.items():
            counts: Counter[str] = Counter()
            for word, n in seen.items():
                counts[f"script {script(word)}"] += n * len(word)
            known = list(seen)
            for i in range(0, len(known), SCORED_WORDS):
                some = known[i : i + SCORED_WORDS]
                runs, starts = buckets(some)
                times = np.repeat([seen[w] for w in some], np.diff(starts, append=len(runs[0])))
                total = sum(np.bincount(r, times, BUCKETS + 1) for r in runs)[:BUCKETS]
                counts.update({str(b): int(total[b]) for b in np.flatnonzero(total)})
            n = pa.array(list(counts.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(counts), pa.string()), pa.array(list(counts), pa.string()), n], ["lang", "what", "n"])

    rows = labelled.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = rows.mapInArrow(run, "lang string, what string, n long").groupBy("lang", "what").agg(F.sum("n").alias("n"))
    table: dict[str, dict[str, int]] = defaultdict(dict)
    for r in counts.toLocalIterator():
        table[r["lang"]][r["what"]] = r["n"]
    languages = sorted(table)
    weights = np.full((BUCKETS, len(languages)), 0.5)
    scripts = defaultdict(list)
    for i, name in enumerate(languages):
        letters = {k[7:]: n for k, n in table[name].items() if k.startswith("script ")}
        for s, n in letters.items():
            if n >= SCRIPT_SHARE * sum(letters.values()):
                scripts[s].append(i)
        for k, n in table[name].items():
            if not k.startswith("script "):
                weights[int(k), i] += n
    weights = np.append(np.log(weights / weights.sum(axis=0)), np.zeros((1, len(languages))), axis=0)
    return Model(languages, weights.astype(np.float32), dict(scripts))


def fit_sample(labelled: DataFrame, doc: Column, docs: int = FIT_DOCS) -> DataFrame:
    """About ``docs`` rows of ``labelled``, chosen by a hash of ``doc``, spread over the whole table."""
    n = labelled.count()
    return labelled.where(F.pmod(F.xxhash64(doc), F.lit(1_000_000)) < math.ceil(1e6 * docs / max(n, docs)))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of each word: the sequence with the largest sum of scores less ``switch`` per change.

    The best single language is the answer, and the word-by-word search is
    spared, if no stretch gains more than a switch in another language, nor do
    the best first and last stretches together: a path of n stretches pays n - 1
    switches.
    """
    n, k = scores.shape
    top = int(scores.sum(axis=0).argmax())
    gain = np.zeros((n + 1, k))
    np.cumsum(scores - scores[:, top : top + 1], axis=0, out=gain[1:])
    ends = gain.max() + (gain[-1] - gain).max()
    if ends <= switch and (gain - np.minimum.accumulate(gain, axis=0)).max() <= switch:
        return np.full(n, top)
    came = np.empty((n, k), np.int32)
    value = scores[0].astype(float)
    stay = np.arange(k)
    for i in range(1, n):
        b = int(value.argmax())
        moved = value[b] - switch
        came[i] = np.where(value >= moved, stay, b)
        value = np.maximum(value, moved) + scores[i]
    path = np.empty(n, int)
    path[-1] = int(value.argmax())
    for i in range(n - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def label_languages(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share of the letters) and ``spans``.

    ``spans`` lists the text's stretches as language:start:end in code points,
    end exclusive. A text that is NULL or has no letters is ``und`` with score
    0 and no spans, and so is every text if the model has no language. Results
    replace input columns of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[str | None], tuple]:
        model = shared.value
        known: dict[str, int] = {}
        scored = np.empty((SCORED_WORDS, len(model.languages)), np.float32)

        def label(value: str | None) -> tuple:
            nonlocal scored
            words = letter_runs(value) if value and model.languages else []
            if not words:
                return "und", 0.0, []
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set(words).difference(known))
            for i in range(0, len(new), SCORED_WORDS):
                some = new[i : i + SCORED_WORDS]
                start, end = len(known), len(known) + len(some)
                if end > len(scored):
                    scored = np.concatenate([scored, np.empty((end, len(model.languages)), np.float32)])
                scored[start:end] = model.word_scores([w.lower() for w in some])
                known.update(zip(some, range(start, end)))
            path = best_path(scored[np.fromiter(map(known.__getitem__, words), int, len(words))])
            letters = np.bincount(path, np.fromiter(map(len, words), int, len(words)), len(model.languages))
            first = np.flatnonzero(np.diff(path, prepend=-1))
            last = np.append(first[1:], len(path)) - 1
            if len(first) == 1:
                bounds = [(LETTERS.search(value).start(), value.rindex(words[-1]) + len(words[-1]))]
            else:
                places = [m.span() for m in LETTERS.finditer(value)]
                bounds = [(places[a][0], places[b][1]) for a, b in zip(first, last, strict=True)]
            spans = [f"{model.languages[path[a]]}:{start}:{end}" for a, (start, end) in zip(first, bounds, strict=True)]
            return model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans

        return label

    return map_texts(docs, make, {"lang_pred": "string", "score": "double", "spans": "array<string>"}, text, keep_text)
