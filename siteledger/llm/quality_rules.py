"""Quality rules as a short-circuit cascade.

Each rule looks at one text and says whether to reject it. Rules differ widely
in cost and in how much they reject, so both are measured on a small sample and
the rules then run in order of rejections per second spent; a text's first
rejection ends its checks. The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import map_texts, spaced_words

SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

#: Texts looked at to order the rules, and the longest text among them.
SAMPLE_ROWS = 300
SAMPLE_CHARS = 50_000


class Text:
    """One text with the measures that rules share, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return spaced_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [x for x in self.text.split("\n") if x.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text holds at least twice."""
        if self.n_words < 4:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.array([seen.setdefault(w, len(seen)) for w in self.words])
        pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        repeated = count[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift : shift + len(repeated)] |= repeated
        return int(inside.sum())

    @cached_property
    def n_shouted(self) -> int:
        """Exclamation marks that follow another one."""
        return self.raw.count(b"!!")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def too_short(t: Text) -> bool:
    return t.n_words < 50


def repetitive(t: Text) -> bool:
    return 100 * t.n_repeat_words > 50 * t.n_words


def symbol_heavy(t: Text) -> bool:
    return 5 * t.n_symbols > t.n_words


def same_lines(t: Text) -> bool:
    return 2 * t.n_dup_lines > len(t.lines)


def shouting(t: Text) -> bool:
    return 4 * t.n_shouted > t.n_words


def odd_word_length(t: Text) -> bool:
    return not 2 * t.n_words <= t.word_chars <= 30 * t.n_words


#: The first two decide ``base_failed``.
BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("same_lines", same_lines),
    Rule("shouting", shouting),
    Rule("odd_word_length", odd_word_length),
)


def order_rules(texts: Sequence[str | None], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """``rules`` by rejections per second on ``texts``, best first; without texts, as given.

    Every rule is timed on fresh texts, so it pays for the measures it needs.
    """
    worth = {}
    for rule in rules:
        fresh = [Text(t) for t in texts]
        start = time.perf_counter()
        rejected = sum(map(rule.rejects, fresh))
        worth[rule.name] = rejected / max(time.perf_counter() - start, 1e-9)
    return sorted(rules, key=lambda r: -worth[r.name])


def sample_texts(docs: DataFrame, text: str = "text") -> list[str | None]:
    """At most SAMPLE_ROWS texts of up to SAMPLE_CHARS characters, from the first partitions that have them."""
    short = docs.select(text).where(F.coalesce(F.length(text), F.lit(0)) <= SAMPLE_CHARS)
    return [r[0] for r in short.take(SAMPLE_ROWS)]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``kept`` (no rule rejects the text) and the whole-number ``measures`` asked for.

    A NULL text counts as empty. Columns of ``docs`` named like a result are
    replaced; an empty table gives an empty result; repeated rows stay.
    """
    ordered = order_rules(sample_texts(docs, text), rules)

    def make() -> Callable[[str | None], tuple]:
        def judge(value: str | None) -> tuple:
            t = Text(value)
            kept = not any(r.rejects(t) for r in ordered)
            return (*(getattr(t, m) for m in measures), kept)

        return judge

    return map_texts(docs, make, {**dict.fromkeys(measures, "long"), "kept": "boolean"}, text, keep_text)
