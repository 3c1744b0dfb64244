"""License notices found by an exact set-similarity join with templates.

A notice seldom appears word for word, so a text block matches a template when
it holds at least THRESHOLD of the template's distinct words. Template words
are put in order of their frequency over the whole corpus, rarest first. A
block that matches must hold one of the first few (the prefix), must be long
enough, and must have enough words left after its first hit; blocks that pass
these filters are compared in full, so no match is missed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import folded_words, map_texts

#: Label by phrase; a phrase's words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common public notices, by label.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "cc-by": "This work is licensed under a Creative Commons Attribution International License",
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Share of a template's distinct words that a matching block holds.
THRESHOLD = 0.8


def corpus_counts(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each of ``words`` (a fixed, small set) occurs in all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                total.update(filter(words.__contains__, folded_words(value.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    parts = docs.select(text).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Template:
    """One notice, ready for the join: its distinct words from rare to frequent."""

    def __init__(self, label: str, notice: str, counts: Mapping[bytes, int], threshold: float = THRESHOLD):
        words = folded_words(notice)
        self.label = label
        self.tokens = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(self.tokens)}
        self.needed = math.ceil(threshold * len(self.tokens) - 1e-9)
        self.prefix = frozenset(self.tokens[: len(self.tokens) - self.needed + 1])
        self.step = len(words)

    def best_block(self, words: list[bytes]) -> tuple[float, int, int]:
        """(share of the template held, first word, end) of the best matching block, share 0 without a match.

        Blocks are twice the notice's length and begin every notice length, so
        any stretch as long as the notice lies inside one.
        """
        best = (0.0, 0, 0)
        places = [i for i, w in enumerate(words) if w in self.prefix]
        for block in sorted({max(0, i // self.step - back) for i in places for back in (0, 1)}):
            start, end = block * self.step, min((block + 2) * self.step, len(words))
            if end - start < self.needed:
                continue
            at = bisect_left(places, start)
            if at == len(places) or places[at] >= end:
                continue
            held = sorted({self.rank[w] for w in words[start:end] if w in self.rank})
            # Nothing rarer than the first hit is left to match.
            if len(self.tokens) - held[0] < self.needed or len(held) < self.needed:
                continue
            best = max(best, (len(held) / len(self.tokens), -start, end))
        return best[0], -best[1], best[2]


def phrase_starts(words: list[bytes], phrase: bytes) -> list[int]:
    """Word positions where ``phrase`` (words joined by one space) begins."""
    joined = b" " + b" ".join(words) + b" "
    wanted, starts, at, seen, n = b" " + phrase + b" ", [], 0, 0, 0
    while (at := joined.find(wanted, at)) >= 0:
        n += joined.count(b" ", seen, at)
        starts.append(n)
        seen = at
        at += 1
    return starts


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, text: str = "text", keep_text: bool = False
) -> DataFrame:
    """``docs`` with the licenses of each text.

    ``n_words``; ``n_phrases``, ``first_word`` and ``last_word``: how many
    license phrases, and the first and last word one begins at (NULL without);
    ``phrase_labels`` and ``labels`` (with matching templates): sorted,
    comma-joined; ``score``: 1 for a phrase, else the largest share of a
    template that a matching block holds, else 0. A NULL or empty text has no
    words and no labels. Results replace input columns of the same names.
    """
    counts = corpus_counts(docs, {w for t in templates.values() for w in folded_words(t)}, text)
    ready = [Template(label, notice, counts) for label, notice in templates.items()]
    phrases = {p.encode(): label for p, label in PHRASES.items()}

    def make() -> Callable[[str | None], tuple]:
        prefix = frozenset().union(*(t.prefix for t in ready))

        def find(value: str | None) -> tuple:
            words = folded_words(value)
            present = set(words)
            starts = {p: phrase_starts(words, p) for p in phrases if present.issuperset(p.split())}
            places = [i for x in starts.values() for i in x]
            base = {phrases[p] for p, x in starts.items() if x}
            shares = {}
            if not prefix.isdisjoint(present):
                # Distinct words of the whole text bound what any block can hold.
                able = (t for t in ready if sum(w in present for w in t.tokens) >= t.needed)
                shares = {t.label: share for t in able if (share := t.best_block(words)[0])}
            return (
                len(words),
                len(places),
                min(places, default=None),
                max(places, default=None),
                ",".join(sorted(base)),
                ",".join(sorted(base | set(shares))),
                1.0 if base else max(shares.values(), default=0.0),
            )

        return find

    fields = {
        "n_words": "long",
        "n_phrases": "long",
        "first_word": "long",
        "last_word": "long",
        "phrase_labels": "string",
        "labels": "string",
        "score": "double",
    }
    return map_texts(docs, make, fields, text, keep_text)
