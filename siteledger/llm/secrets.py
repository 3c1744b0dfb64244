"""Secret scan with corpus-wide ownership.

A credential in one owner's texts only looks live; the same value under many
owners is a copied example. Candidates are found text by text, their hashes are
counted by distinct owner and repository over the whole corpus, and each text
learns how many of its candidates belong to one owner.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import map_texts, stored

#: Kind, pattern, group that holds the secret, least length of that group; in order of precedence at one start.
KINDS: tuple[tuple[str, re.Pattern, int, int], ...] = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
    ("pem", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"), 0, 60),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0, 40),
)
ORDER = {kind: i for i, (kind, *_) in enumerate(KINDS)}


def find_secrets(text: str | None) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, secret) of every match in ``text``, by start, then kind as listed; NULL has none.

    Matches of one kind don't overlap; a match whose secret is too short is
    passed over whole. Offsets are code points, the end is exclusive.
    """
    found = []
    for kind, pattern, group, least in KINDS:
        for m in pattern.finditer(text or ""):
            if len(m[group]) >= least:
                found.append((m.start(), kind, m.end(), m[group]))
    return sorted(found, key=lambda x: (x[0], ORDER[x[1]]))


def _scan() -> Callable[[str | None], tuple]:
    def scan(text: str | None) -> tuple:
        found = find_secrets(text)
        spans = [f"{kind}:{start}:{end}" for start, kind, end, _ in found]
        return spans, [hashlib.sha256(x[3].encode()).hexdigest()[:32] for x in found]

    return scan


def scan_secrets(
    docs: DataFrame, doc: str = "doc_id", owner: str = "source", repository: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc``, ``spans`` (array of kind:start:end), ``n_owned``, ``n_shared``.

    ``n_owned`` counts the row's spans whose secret occurs under one owner
    only, ``n_shared`` those found under several. Where texts have no
    repository of their own, each document counts as one. NULL owners count as
    one owner. Rows that share a document id are scanned apart but get the
    counts of the id. Secrets themselves are never returned.
    """
    columns = docs.select(
        docs[doc].alias("_doc"), docs[owner].alias("_owner"), docs[repository].alias("_repo"), docs[text].alias("_t")
    )
    found = stored(map_texts(columns, _scan, {"spans": "array<string>", "hashes": "array<string>"}, "_t"), "secrets")
    ownership = secret_ownership(found)
    each = found.select("_doc", F.explode("hashes").alias("hash"))
    per_doc = (
        each.join(ownership, "hash")
        .groupBy("_doc")
        .agg(F.count_if(F.col("n_owners") == 1).alias("n_owned"), F.count_if(F.col("n_owners") > 1).alias("n_shared"))
        .withColumnRenamed("_doc", "_of")
    )
    none = F.lit(0).cast("long")
    return found.join(per_doc, found["_doc"].eqNullSafe(per_doc["_of"]), "left").select(
        F.col("_doc").alias(doc),
        "spans",
        F.coalesce("n_owned", none).alias("n_owned"),
        F.coalesce("n_shared", none).alias("n_shared"),
    )


def secret_ownership(found: DataFrame) -> DataFrame:
    """Per secret hash: ``n_owners`` and ``n_repositories`` over the corpus.

    Copies inside a repository collapse first, then repositories inside an
    owner, so a secret copied everywhere reaches its last count as one row per
    owner and task.
    """
    places = found.select(F.explode("hashes").alias("hash"), "_owner", "_repo").distinct()
    owners = places.groupBy("hash", "_owner").agg(F.count(F.lit(1)).alias("n"))
    return owners.groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
