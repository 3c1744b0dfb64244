"""Shared steps of the text operators: words, per-text columns, stored tables."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from siteledger.session import new_work_folder

#: Arrow type of each column type the operators return.
ARROW = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

_UPPER = bytes(range(65, 91))
#: Maps ASCII letters to lower case and every other ASCII sign but digits to a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(_UPPER, _UPPER.lower())
)


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case, as UTF-8."""
    return text.encode().translate(_FOLD).split() if text else []


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[str | None], tuple]],
    fields: dict[str, str],
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``fields`` (name to type) computed from each row's ``text``.

    ``make`` runs once per task and returns the function applied to each text,
    so caches and vocabularies are built once. A computed column replaces an
    input column of the same name; ``text`` itself is left out unless kept.
    """
    names = {f.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in names and (keep_text or c != text)]
    source = docs.select(*[docs[c] for c in kept if c != text], docs[text].cast("string").alias("_text"))
    others = [c for c in kept if c != text]
    ddl = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    ddl += [f"`{text}` string"] if text in kept else []
    ddl += [f"`{c}` {kind}" for c, kind in fields.items()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            rows = [one(t.as_py()) for t in texts]
            columns = [*batch.columns[:-1], *([texts] if text in kept else [])]
            for i, kind in enumerate(fields.values()):
                columns.append(pa.array([r[i] for r in rows], ARROW[kind]))
            yield pa.RecordBatch.from_arrays(columns, [*others, *([text] if text in kept else []), *fields])

    return source.mapInArrow(run, ", ".join(ddl))


def stored(df: DataFrame, label: str, large: bool = False) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Unlike a checkpoint the copy is compressed and read column by column.
    The shuffle files behind it are not needed again; Spark deletes them once
    the planning process has collected its garbage. After a ``large`` step that
    is asked for, as several of them would otherwise fill the disks together.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    if large:
        # Reports of the write hold its plan for a moment longer, so one collection comes too early.
        for pause in (0, 0.3):
            time.sleep(pause)
            gc.collect()
            spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
