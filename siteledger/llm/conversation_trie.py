"""The trie of all conversations: which openings they share, and what sharing saves.

Identical conversations are collapsed to one weighted sequence first. Every
figure of a node is then a sum over the sequences that begin with it, so a
common opening or a conversation with very many copies is added up before it is
shuffled, and no step goes through the trie level by level.

A node is named by a hash of its turns. Of the sequences through it, the one
with the smallest conversation id stands for it; a sequence stands for the lower
end of its path, from some depth (``top``) on. That lets each node be counted
once among sums over sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.texts import stored

ROOT = b""
#: Conversation ids written out at a time for the list of a node.
LISTED = 1024


def gather_turns(rows: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``): the roles and texts of each conversation by turn, a NULL turn first.

    NULL roles and texts become empty. Rows of one turn go by role, then text.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(said))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def node_paths(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``path``, ``rest``): the nodes of each conversation from the root on, and the UTF-8 bytes said from each one to the end."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, rests = [], []
            for turns in batch.column(1):
                path, sizes = [ROOT], [0]
                for turn in turns.as_py() or []:
                    role, text = ((turn or {}).get(x) or "" for x in ("role", "text"))
                    role, text = role.encode(), text.encode()
                    name = hashlib.blake2b(path[-1], digest_size=16)
                    name.update(b"%d:" % len(role) + role)
                    name.update(text)
                    path.append(name.digest())
                    sizes.append(len(text))
                for i in range(len(sizes) - 1, 0, -1):
                    sizes[i - 1] += sizes[i]
                paths.append(path)
                rests.append(sizes)
            arrays = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(rests, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "path", "rest"])

    known = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), "turns")
    return known.mapInArrow(run, "conv_id long, path array<binary>, rest array<long>")


def conversation_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of ``conversations`` (``conv_id``, ``turns`` as :func:`gather_turns` gives them).

    One row per node, the textless root included: ``node`` (its name),
    ``conv_id`` (smallest conversation through it), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, and ``saved_bytes``: what its subtree would not repeat if
    every shared turn were stored once. The text of a node is turn ``depth`` of
    conversation ``conv_id``. ``ends`` tells at which ``node`` each ``conv_id``
    ends. Conversations without turns end at the root, those without an id are
    left out, and an id that occurs twice counts twice. No conversations give no
    nodes.
    """
    paths = stored(node_paths(conversations), "paths")
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    whole = paths.groupBy(F.element_at("path", -1).alias("end")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("first"), F.first("path").alias("path"), F.first("rest").alias("rest")
    )
    sequences = stored(whole, "sequences")

    parents = F.concat(F.array(F.lit(None).cast("binary")), "path").alias("parent")
    steps = sequences.select("first", F.posexplode(F.arrays_zip(F.col("path").alias("node"), parents)).alias("depth", "at"))
    steps = steps.where("at.node IS NOT NULL")
    owners = steps.groupBy("at.node").agg(F.min(F.struct("first", "depth", "at.parent")).alias("own"))
    owners = stored(owners.select("node", "own.*"), "owners")
    tops = owners.groupBy("first").agg(F.min(F.struct("depth", "parent")).alias("top")).select("first", "top.*")
    above = owners.select(F.col("node").alias("parent"), F.col("first").alias("above"))
    tops = tops.join(above, "parent", "left").select("first", F.col("depth").alias("top"), "above")
    inner = sequences.select(F.explode(F.slice("path", 1, F.size("path") - 1)).alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select("end", F.lit(1).alias("leaf"))

    known = sequences.join(tops, "first", "left").join(leaves, "end", "left")
    last = F.size("path") - 1
    known = known.select("first", "weight", "top", "above", "leaf", last.alias("last"), F.get("rest", F.col("top")).alias("owned"),
                         F.posexplode(F.arrays_zip(F.col("path").alias("node"), "rest")).alias("depth", "at"))
    depth, top = F.col("depth"), F.col("top")
    counted_once = F.when(top.isNull(), 0).when(depth >= top, F.col("at.rest")).otherwise(F.col("owned"))
    child = (depth + 1).between(top, F.col("last"))
    parent = F.when(depth > top, F.col("first")).otherwise(F.col("above"))
    nodes = known.groupBy(F.col("at.node").alias("node")).agg(
        F.min(F.struct("first", "depth", parent.alias("parent"))).alias("own"),
        F.sum("weight").alias("n_convs"),
        F.count_if(F.coalesce(child, F.lit(False))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("at.rest") - counted_once).alias("saved_bytes"),
    )
    return nodes.select(
        "node", F.col("own.first").alias("conv_id"), F.col("own.depth").cast("long").alias("depth"),
        F.col("own.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes",
    ), ends


def list_digests(ends: DataFrame) -> DataFrame:
    """(``node``, ``sha256``) of the ascending ids that end at each node, joined by commas.

    Ids are put in order over all tasks and written out in short stretches;
    a node's digest then takes in its stretches one after the other.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not out or out[-1][0] != node or len(out[-1][2]) >= LISTED:
                    out.append((node, conv, []))
                out[-1][2].append(str(conv))
            columns = [pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([",".join(o[2]) for o in out])], ["node", "start", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column(0), batch.column(2), strict=True):
                node = node.as_py()
                if node != now:
                    if running:
                        nodes.append(now)
                        digests.append(running.hexdigest())
                    now, running = node, hashlib.sha256(ids.as_py().encode())
                else:
                    running.update(b"," + ids.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([running.hexdigest()])], ["node", "sha256"])

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
    stretches = ordered.mapInArrow(write, "node binary, start long, ids string")
    return stretches.repartition("node").sortWithinPartitions("node", "start").mapInArrow(digest, "node binary, sha256 string")
