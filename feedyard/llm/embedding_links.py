"""Links between embeddings whose cosine reaches ``COSINE``.

Every vector is turned by a random rotation and cut to a binary code of eight bits a
dimension. Beside the code lies a correction factor, how far the code points along the
vector, and how much of the vector the code misses. Two codes and their factors estimate
the inner product without bias, and the missing parts bound the estimate's error. A pair
whose bounds lie on one side of the limit is settled; only the others are computed again
from the vectors, in double precision.

Candidates share a bucket: the sides of a few random planes that a code lies on. Buckets
stay at about ``BUCKET`` codes whatever the table's size, and as many tables of buckets
are made as ``RECALL`` needs for a pair right at the limit. Buckets of more than ``TILE``
codes are compared in several tasks. Codes alone go to the buckets; a whole vector
follows only where one of its pairs is open.

Equal vectors are compared once. Pairs are never listed: tasks return the number of links
per vector and links enough to connect its class. A pair that shares several buckets
counts in the first.

NULL, empty and zero vectors, those with NULL or non-finite components and those without
an id have no links. Ids must be unique, except that whole rows may repeat: each counts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import components, local_classes
from feedyard.llm.storage import stored

COSINE = 0.9
RECALL = 0.998
BUCKET = 2048
TILE = 4096
LEVELS = 127
PAIRS_AT_ONCE = 1 << 17

CODE = "width int, code binary, factor double, missing double"
PLACE = ["width", "tab", "bucket", "low", "high"]
PLACES = "width int, tab int, bucket long, low int, high int"


def layout(vectors: int) -> tuple[int, int]:
    """Planes per table and number of tables for so many vectors."""
    planes = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    same = (1 - math.acos(COSINE) / math.pi) ** planes
    return planes, 1 if planes == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def unit(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of one width at length 1."""
    flat = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, correction factor and length of the missing part of every unit vector."""
    size = vectors.shape[1]
    turned = vectors @ np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    code = np.rint(turned * (LEVELS / np.abs(turned).max(axis=1, keepdims=True)))
    along = np.einsum("ij,ij->i", code, turned)
    return code.astype(np.int8), 1 / along, np.linalg.norm(turned - code / along[:, None], axis=1)


def decode(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(-1, width).astype(np.float64)


def sides(code: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of each code in each table. Whole numbers keep the sums exact, so every task finds the same."""
    normals = np.rint(256 * np.random.default_rng(code.shape[1] + 1).standard_normal((code.shape[1], planes * tables)))
    above = (code @ normals > 0).reshape(len(code), tables, planes)
    return above @ (1 << np.arange(planes, dtype=np.int64))


def _coded(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id``, a digest of the vector (NULL where it can have no links) and its code."""
    broken = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & ~broken & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array(batch.column("size").fill_null(0))
            for width in np.unique(size).tolist():
                part = batch.filter(pa.array(size == width))
                n = part.num_rows
                if not width:
                    columns = [pa.nulls(n, t) for t in (pa.binary(), pa.int32(), pa.binary(), pa.float64(), pa.float64())]
                else:
                    whole = np.asarray(part.column("v").flatten(), np.float64).reshape(n, width)
                    found, factor, missing = encode(unit(part.column("v"), width))
                    columns = [pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in whole], pa.binary()),
                               pa.array(np.full(n, width, np.int32)), pa.array([c.tobytes() for c in found], pa.binary()),
                               pa.array(factor), pa.array(missing)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "same", "width", "code", "factor", "missing"])

    sized = rows.withColumn("v", F.when(usable, F.col("v"))).select("id", "v", F.when(F.col("v").isNotNull(), F.size("v")).alias("size"))
    return sized.mapInArrow(code, f"id long, same binary, {CODE}")


def embedding_links(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Per vector: ``n_links`` and ``component_id``, the least id that links lead to."""
    coded = stored(_coded(vectors, vec_id, embedding), "codes")
    equal = coded.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("width", "code", "factor", "missing")))
    different = stored(equal, "vectors")
    planes, tables = layout(different.count())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width).tolist():
                part = batch.filter(pa.array(width == w))
                found = sides(decode(part.column("code"), w), planes, tables)
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))], [*part.schema.names, "buckets"])

    placed = different.drop("same").mapInArrow(place, f"id long, copies long, {CODE}, buckets array<long>")
    members = placed.select("id", "copies", "width", "code", "factor", "missing", F.posexplode("buckets").alias("tab", "bucket"))
    key = ["width", "tab", "bucket"]
    large = members.groupBy(key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    dealt = members.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")
    dealt = dealt.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other")

    def compare(table: pa.Table) -> pa.Table:
        """Links among the codes of one tile, or between two; with vectors at hand, those that codes leave open."""
        width, tab, _, first, last = (table.column(c)[0].as_py() for c in PLACE)
        ids, copies, tile, factor, missing = (table.column(c).to_numpy() for c in ("id", "copies", "tile", "factor", "missing"))
        code, n = decode(table.column("code"), width), len(ids)
        exact = unit(table.column("v").combine_chunks(), width) if "v" in table.column_names else None
        low, high = np.flatnonzero(tile == first), np.flatnonzero(tile == last)
        rough = (code * factor[:, None]).astype(np.float32)
        least = COSINE - 2 * missing.max() - missing.max() ** 2 - 1e-4
        earlier = sides(code, planes, tables)[:, :tab]
        links, label, open_ = np.zeros(n, np.int64), np.arange(n), np.zeros(n, bool)
        step = max(1, PAIRS_AT_ONCE // max(len(high), 1))
        for start in range(0, len(low), step):
            i, j = np.nonzero(rough[low[start:start + step]] @ rough[high].T >= least)
            i, j = low[start + i], high[j]
            once = (i < j) if first == last else np.ones(len(i), bool)
            i, j = i[once], j[once]
            fresh = (earlier[i] != earlier[j]).all(axis=1)
            i, j = i[fresh], j[fresh]
            if not len(i):
                continue
            estimate = np.einsum("ij,ij->i", code[i], code[j]) * (factor[i] * factor[j])
            error = missing[i] + missing[j] + missing[i] * missing[j] + 1e-9
            unsure = np.abs(estimate - COSINE) <= error
            if exact is None:
                open_[i[unsure]] = open_[j[unsure]] = True
                near = ~unsure & (estimate > COSINE)
            else:
                i, j = i[unsure], j[unsure]
                near = np.einsum("ij,ij->i", exact[i], exact[j]) >= COSINE
            i, j = i[near], j[near]
            links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
            label = local_classes(n, np.concatenate((np.arange(n), i)), np.concatenate((label, j)))
        some = np.flatnonzero((links > 0) | open_)
        result = pa.table({"a": ids[label[some]], "b": ids[some], "n": links[some]})
        if exact is None:
            # An open member is handed on with all that the second look needs.
            closed = pa.array(~open_[some])
            for name in [*PLACE, "tile", "copies", "code", "factor", "missing"]:
                column = table.column(name).take(pa.array(some))
                result = result.append_column(name, pa.compute.if_else(closed, pa.scalar(None, column.type), column))
        return result

    settled = stored(dealt.groupBy(PLACE).applyInArrow(
        compare, f"a long, b long, n long, {PLACES}, tile int, copies long, code binary, factor double, missing double"), "links")
    unsettled = settled.where("code is not null").drop("a", "n").withColumnRenamed("b", "id")
    whole = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    whole = whole.join(unsettled.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.first("v").alias("v"))
    rechecked = unsettled.join(whole, "id").groupBy(PLACE).applyInArrow(compare, "a long, b long, n long")
    found = stored(settled.select("a", "b", "n").where("n > 0").unionByName(rechecked), "links")
    counts = found.groupBy(F.col("b").alias("id")).agg(F.sum("n").alias("n"))
    named = different.select("same", "id", "copies").join(counts, "id", "left").join(components(found), "id", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return coded.select("id", "same").join(named, "same", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
