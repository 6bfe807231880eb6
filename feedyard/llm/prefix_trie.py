"""The trie of conversations that begin alike: how many share each opening, and what sharing saves.

A node stands for a distinct sequence of first turns. Nodes are named by halving
depths: a range of depths is cut in the middle, the turns before the cut are hashed
as one segment, and the prefix that ends at the cut is named after the range's root
and that segment. The upper half hangs below the old root, each lower half below
the cut prefix it continues, and both are cut again. All ranges of one size are
handled by the same Spark job, so a trie of depth d takes about log2(d) of them,
whatever the number of conversations, and no task needs a whole conversation.

Sums over subtrees go the other way: once the totals inside the ranges of a size are
known, those of the lower half's roots are grafted onto all their ancestors in the
upper half.

Turns are ordered by ``turn`` (NULL first), then role, then text; NULL roles and
texts are empty, and repeated rows are turns of their own. Further columns are ignored.
Without conversations the trie is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

# Turn numbers that are counted off together; longer conversations are numbered in several tasks.
SPAN = 4096
NO_IDS = hashlib.sha256(b"").hexdigest()
ROOT = b""


def _digest(*parts: Column) -> Column:
    """128 bits of a hash: enough to tell all nodes apart."""
    return F.unhex(F.left(F.sha2(F.concat(*parts), 256), F.lit(32)))


def numbered_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, ``place`` (from 1 without gaps), ``role`` and ``text`` of every turn."""
    rows = turns.select(key, "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).cast("long"))
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "span").count().select(key, "span", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(key, "span").orderBy("turn", "role", "text"))
    return rows.withColumn("within", within).join(starts, [key, "span"]).select(
        key, (F.col("before") + F.col("within")).alias("place"), "role", "text")


def _segments(turns: DataFrame) -> list[DataFrame]:
    """For every size 1, 2, 4, ...: digests of the whole segments (``conv``, ``at``) of so many turns."""
    levels = [turns.select("conv", (F.col("place") - 1).alias("at"), "digest")]
    while True:
        second = F.col("at") % 2 == 1
        pairs = levels[-1].groupBy("conv", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(~second, F.col("digest"))).alias("a"), F.max(F.when(second, F.col("digest"))).alias("b"))
        joined = stored(pairs.where("b is not null").select("conv", "at", _digest(F.col("a"), F.col("b")).alias("digest")), "segments")
        if joined.isEmpty():
            return levels
        levels.append(joined)


def _prefixes(conversations: DataFrame, segments: list[DataFrame]) -> DataFrame:
    """The name of the prefix of every ``depth`` of every ``conv``."""
    named = [conversations.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"))]
    for level in reversed(range(len(segments))):
        size = 1 << level
        roots = reduce(DataFrame.unionByName, named)
        halves = segments[level].where("at % 2 = 0").select("conv", (F.col("at") * size).alias("depth"), "digest")
        cut = roots.join(halves, ["conv", "depth"])
        named.append(stored(cut.select("conv", (F.col("depth") + size).alias("depth"), _digest(F.col("name"), F.col("digest")).alias("name")), "prefixes"))
    return reduce(DataFrame.unionByName, named)


def _grafted(nodes: DataFrame, prefixes: DataFrame, levels: int, sums: list[str]) -> DataFrame:
    """``nodes`` with each of ``sums`` added up over the node's subtree."""
    totals = nodes.select("name", "conv", "depth", *sums)
    for level in range(levels):
        size = 1 << level
        roots = totals.where(F.col("depth") % (2 * size) == size).select("conv", F.floor(F.col("depth") / size - 1).alias("range"), *sums)
        above = prefixes.select("conv", F.floor(F.col("depth") / size).alias("range"), "name", "depth").where("range % 2 = 0")
        grafts = above.join(roots, ["conv", "range"]).select("name", F.lit(None).cast("long").alias("conv"), "depth", *sums)
        totals = stored(totals.unionByName(grafts).groupBy("name", "depth").agg(
            F.min("conv").alias("conv"), *(F.sum(c).alias(c) for c in sums)), "totals")
    return totals


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    names, start = batch.column("name").to_pylist(), 0
    for i in range(1, len(names) + 1):
        if i == len(names) or names[i] != names[start]:
            yield names[start], start, i
            start = i


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of every ``name``.

    Ids are first joined to pieces in all tasks, as one name may hold most of them;
    the pieces of a name then pass through one task in order, which keeps only the hash.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("conv").to_pylist(), list(_runs(batch))
            yield pa.RecordBatch.from_pydict({
                "name": pa.array([name for name, _, _ in runs], pa.binary()), "first": pa.array([ids[a] for _, a, _ in runs], pa.int64()),
                "ids": pa.array([",".join(map(str, ids[a:b])) for _, a, b in runs], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        give = lambda: pa.RecordBatch.from_pydict({"name": pa.array([name], pa.binary()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            texts = batch.column("ids")
            for found, a, b in _runs(batch):
                if found != name:
                    if state:
                        yield give()
                    name, state = found, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(texts[i].as_py() for i in range(a, b)).encode())
        if state:
            yield give()

    pieces = ends.repartitionByRange("name", "conv").sortWithinPartitions("name", "conv").mapInArrow(join, "name binary, first long, ids string")
    return pieces.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per node: ``depth``, the least id of its conversations (``key``) and that of its parent,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree, and a digest of the ids that end there.

    ``saved_tokens`` counts the code points that need not be read again when every opening is read once.
    ``conversations`` adds ids that have no turns; they end at the root.
    """
    role, text = F.col("role"), F.col("text")
    hashed = _digest(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary"))
    rows = stored(numbered_turns(turns, key).select(
        F.col(key).cast("long").alias("conv"), "place", hashed.alias("digest"), F.length(text).cast("long").alias("chars")), "turns")
    lengths = rows.groupBy("conv").agg(F.count("*").alias("depth"))
    if conversations is not None:
        others = conversations.select(F.col(key).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"))
        lengths = lengths.unionByName(others).groupBy("conv").agg(F.max("depth").alias("depth"))
    lengths = stored(lengths, "lengths")

    segments = _segments(rows)
    prefixes = stored(_prefixes(lengths, segments), "prefixes")
    members = prefixes.groupBy("name", "depth").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    parents = prefixes.select("conv", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    chars = rows.select("conv", F.col("place").alias("depth"), "chars")
    nodes = stored(members.join(parents, ["conv", "depth"], "left").join(chars, ["conv", "depth"], "left"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0)),
    }), "nodes")
    totals = _grafted(nodes, prefixes, len(segments), ["n_leaves", "saved_tokens"])
    ends = _id_digests(prefixes.join(lengths, ["conv", "depth"]).select("name", "conv"))
    above = nodes.select(F.col("name").alias("parent"), F.col("conv").alias("parent_conv"))
    return (
        nodes.drop("n_leaves", "saved_tokens").join(totals.drop("conv", "depth"), "name").join(ends, "name", "left").join(above, "parent", "left")
        .select(F.col("conv").alias(key), "depth", F.col("parent_conv").alias(f"parent_{key}"), "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
