"""Phrase statistics against a count of every phrase in plain Python; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from siteledger.llm.collocations import collocations

WORDS = ["new", "york", "city", "the", "of", "red", "Tape", "é", "漢字", "'s"]


def expected(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        named = [p for p in f if len(p) > 1 and f[p] >= least]
        rows = []
        for p in named:
            if any(len(q) > len(p) and 2 * f[q] >= f[p] and p in (q[:2], q[1:]) for q in named):
                continue
            cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_match_a_full_count(spark):
    rng = random.Random(2)
    weights = [9, 8, 7, 20, 9, 3, 3, 2, 2, 2]
    docs = [("".join(w + rng.choice([" "] * 8 + ["\t ", ", ", ".", "\n"]) for w in rng.choices(WORDS, weights, k=200)), rng.choice(["en", "de", None])) for _ in range(60)]
    docs += [("New York City " * 50, "en"), (None, "en"), ("", "fr"), (" .,\r", None), ("x y z x y z", "fr")] + docs[:5]
    table = spark.createDataFrame([(t, x, 1, "k") for t, x in docs], "text string, lang string, rank int, phrase string")
    for least, top in ((10, 2000), (3, 25)):
        found = collocations(table, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == expected(docs, least, top)
    assert collocations(table.limit(0)).collect() == []
