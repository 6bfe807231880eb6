"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Two lines match when their Jaccard similarity
reaches ``SIMILARITY``; of matching lines only the first in order of document id and
line number stays. Lines without words, such as blank ones and rules, part the text
and always stay.

Each line's words are ordered by rarity. Matching lines must share a word among the
rarest few (the prefix), so lines only meet in the groups of their prefix words.
Within a group, pairs are ruled out by length, by the word's positions, and by
parity bitmaps, which bound how many words two sets don't share; long lines have wide
bitmaps besides, since their words fill the short ones. What remains only joins lines into clusters; a task returns links enough to connect them, never all
pairs. Then the whole lines of each cluster are compared exactly. Lines with the same
words, each as often, are one node throughout, known by a hash of these words.

Rarity comes from word counts over all documents, summed in ``1 << COUNT_BITS``
cells. Word order only steers the join; cells shared by several words don't change
its result.

Ids are integers of up to 64 bits, in any order; rows of one id must have one text and
are cut alike. NULL and empty texts stay as they are, as do documents with a NULL id.
Documents that lose all their lines go. Further columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import components, local_classes
from feedyard.llm.storage import stored
from feedyard.llm.words import Words, mix, slices, text_bytes, text_column, words

SIMILARITY = 0.8
COUNT_BITS = 18
POSTINGS = 200_000  # about so many to a task's group
TILE = 1024
PACK = 128  # lines of small clusters to a comparison
COLUMNS = 4096
FILTER_BITS = 23
LONG = 144  # from so many different words on, a line has a wide bitmap
BLOCKS = 8  # of 64 bits each in a wide bitmap

HASH = np.uint64((1 << 42) - 1)
POSTING = np.dtype([("word", "u8"), ("set", "i8"), ("even", "u8"), ("odd", "u8"), ("size", "u4"), ("place", "u4")])


class Lines(NamedTuple):
    """Lines of a slice: row and number of each, its bytes, and the line of each word."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of_word: np.ndarray


def lines(column: pa.Array, found: Words) -> Lines:
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == ord("\n"))
    start = np.concatenate((breaks + 1, offsets[:-1]))
    row = np.concatenate((np.searchsorted(offsets, breaks, "right") - 1, np.arange(len(column))))
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.append(start[1:], len(data))
    number = np.arange(len(row)) - np.searchsorted(row, row)
    return Lines(row, number, start, end, np.searchsorted(start, found.start, "right") - 1)


class Sets(NamedTuple):
    """Different words of each line, the rarest first: ``word`` holds those of line ``line[i]`` from ``first[i]`` on."""

    line: np.ndarray
    first: np.ndarray
    size: np.ndarray
    word: np.ndarray


def word_sets(of_word: np.ndarray, key: np.ndarray, rarity: np.ndarray) -> Sets:
    """A word is its rarity (8 bits) and 42 bits of its hash; lines are sorted in blocks that leave room for both."""
    word = (rarity[key >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(42)) | (key & HASH)
    line, ordered = [], []
    for begin in range(0, int(of_word[-1]) + 1 if len(of_word) else 0, 1 << 14):
        part = slice(*np.searchsorted(of_word, (begin, begin + (1 << 14))))
        packed = np.sort(((of_word[part] - begin).astype(np.uint64) << np.uint64(50)) | word[part])
        packed = packed[np.append(True, packed[1:] != packed[:-1])[:len(packed)]]
        line.append((packed >> np.uint64(50)).astype(np.int64) + begin)
        ordered.append(packed & np.uint64((1 << 50) - 1))
    line = np.concatenate([np.empty(0, np.int64), *line])
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
    size = np.diff(np.append(first, len(line)))
    return Sets(line[first], first, size, np.concatenate([np.empty(0, np.uint64), *ordered]))


def line_names(of_word: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with words, and for each a hash that lines with the same words, each as often, share."""
    first = np.flatnonzero(np.append(True, of_word[1:] != of_word[:-1])[:len(of_word)])
    return of_word[first], np.add.reduceat(mix(key), first).view(np.int64) if len(first) else np.empty(0, np.int64)


def wide_bitmaps(spot: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Parities of the ``size[i]`` spots from ``first[i]`` on, a row of ``BLOCKS`` numbers for each ``i``."""
    start = np.cumsum(size) - size
    spot = spot[np.repeat(first - start, size) + np.arange(size.sum())]
    flags, block = np.uint64(1) << (spot & np.uint64(63)), (spot >> np.uint64(6)) % np.uint64(BLOCKS)
    out = np.zeros((len(first), BLOCKS), np.uint64)
    for b in range(BLOCKS if len(first) else 0):
        out[:, b] = np.bitwise_xor.reduceat(np.where(block == b, flags, 0), start)
    return out


def postings(column: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An entry for each prefix word of each different line of a slice, and the wide bitmaps of the entries of long lines."""
    found = words(column)
    of_word = lines(column, found).of_word
    sets = word_sets(of_word, found.key, rarity)
    if not len(sets.line):
        return np.empty(0, POSTING), np.empty((0, BLOCKS), np.uint64)
    name, once = np.unique(line_names(of_word, found.key)[1], return_index=True)
    spot = mix(sets.word & HASH)
    flags = np.uint64(1) << (spot & np.uint64(63))
    upper = (spot & np.uint64(64)) > 0
    even = np.bitwise_xor.reduceat(np.where(upper, 0, flags), sets.first)[once]
    odd = np.bitwise_xor.reduceat(np.where(upper, flags, 0), sets.first)[once]
    first, size = sets.first[once], sets.size[once]
    wide = wide_bitmaps(spot, first[size >= LONG], size[size >= LONG])
    prefix = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(prefix)), prefix)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
    out = np.empty(len(owner), POSTING)
    out["word"], out["set"], out["even"], out["odd"] = sets.word[first[owner] + place], name[owner], even[owner], odd[owner]
    out["size"], out["place"] = size[owner], place
    return out, np.repeat(wide, prefix[size >= LONG], axis=0)


def candidate_links(entries: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sets that may match, joined into clusters: each set but the first of a cluster with that one.

    ``wide`` has a row for each entry of a long line, in the order of ``entries``.
    """
    of_wide = np.cumsum(entries["size"] >= LONG) - 1
    order = np.lexsort((entries["set"], entries["size"], entries["word"]))
    entries, of_wide = entries[order], of_wide[order]
    same = (entries["word"][1:] == entries["word"][:-1]) & (entries["set"][1:] == entries["set"][:-1])
    once = np.concatenate(([True], ~same))[:len(entries)]
    entries, of_wide = entries[once], of_wide[once]
    line, which = np.unique(entries["set"], return_inverse=True)
    label = np.arange(len(line))
    word, even, odd, size, place = entries["word"], entries["even"], entries["odd"], entries["size"].astype(np.int64), entries["place"].astype(np.int64)
    left, shift = np.arange(len(entries)), 1
    found, count = [], 0
    while left.size:
        # Entries of a word come by length, so the first that is too long ends a line's search.
        left = left[left + shift < len(entries)]
        right = left + shift
        near = (word[left] == word[right]) & (size[left] >= SIMILARITY * size[right] - 1e-9)
        left, right = left[near], right[near]
        total = size[left] + size[right]
        least = np.ceil(total * SIMILARITY / (1 + SIMILARITY) - 1e-9)
        reach = np.minimum(place[left], place[right]) + np.minimum(size[left] - place[left], size[right] - place[right])
        apart = np.bitwise_count(even[left] ^ even[right]).astype(np.int64) + np.bitwise_count(odd[left] ^ odd[right])
        match = np.flatnonzero((reach >= least) & (total - apart >= 2 * least) & (label[which[left]] != label[which[right]]))
        both = size[left[match]] >= LONG  # and so is the right one, which is no shorter
        a, b = left[match[both]], right[match[both]]
        apart = np.bitwise_count(wide[of_wide[a]] ^ wide[of_wide[b]]).sum(axis=1, dtype=np.int64)
        far = np.zeros(len(match), bool)
        far[both] = size[a] + size[b] - apart < 2 * least[match[both]]
        match = match[~far]
        found.append((which[left[match]], which[right[match]]))
        count += len(found[-1][0])
        shift += 1
        if count > 1 << 18 or not left.size:
            i, j = (np.concatenate(x) for x in zip(*found))
            label = local_classes(len(line), np.concatenate((i, np.arange(len(line)))), np.concatenate((j, label)))
            found, count = [], 0
    moved = np.flatnonzero(label != np.arange(len(line)))
    return line[label[moved]], line[moved]


def repeated(column: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Whether each line (one text per row) matches one before it."""
    found = words(column)
    sets = word_sets(found.row, found.key, rarity)
    n = len(column)
    row = np.repeat(sets.line, sets.size)
    size = np.zeros(n, np.int64)
    size[sets.line] = sets.size
    element = np.unique(sets.word, return_inverse=True)[1]
    by_element = np.argsort(element)
    row, element = row[by_element], element[by_element]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(element.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(element, (begin, begin + COLUMNS)))
        holds = np.zeros((n, min(COLUMNS, int(element[-1]) + 1 - begin)), np.float32)
        holds[row[part], element[part] - begin] = 1
        common += holds @ holds.T
    match = common >= SIMILARITY * (size[:, None] + size - common) - 1e-4
    return np.tril(match, -1).any(axis=1)


def _survey(docs: DataFrame) -> DataFrame:
    """Counts of words by cell (``cell``, ``n``), and name, document and number of every line with words (``set``, ``id``, ``line``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        none = lambda rows: pa.nulls(len(rows), pa.int64())
        batch = lambda *columns: pa.RecordBatch.from_arrays([*columns], ["cell", "n", "set", "id", "line"])
        for part in slices(batches):
            found = words(part.column("text"))
            total += np.bincount(found.key >> np.uint64(64 - COUNT_BITS), minlength=len(total))
            every = lines(part.column("text"), found)
            line, name = line_names(every.of_word, found.key)
            yield batch(none(line), none(line), pa.array(name), part.column("id").take(pa.array(every.row[line])), pa.array(every.number[line]))
        used = np.flatnonzero(total)
        yield batch(pa.array(used), pa.array(total[used]), none(used), none(used), none(used))

    return docs.mapInArrow(read, "cell long, n long, set long, id long, line long")


def _rarity(survey: DataFrame) -> tuple[np.ndarray, int]:
    """A level from 0 (rarest) to 255 for each cell of words, and the number of all words."""
    counts = survey.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    level = np.zeros(1 << COUNT_BITS, np.uint8)
    level[counts["cell"]] = np.minimum(6 * np.log2(1 + counts["n"].to_numpy(float)), 255)
    return level, int(counts["n"].sum())


def marked(docs: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """Rows of ``docs`` as the struct ``row`` with ``mark``: true for every id in ``ids`` (column ``id``) and few others.

    The ids are hashed to a bitmap of fixed size, which is all that is broadcast.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))
    cell, bit = F.floor(F.col("slot") / 64), F.expr("shiftleft(1L, cast(slot % 64 as int))")
    bitmap = ids.select(slot(F.col("id")).alias("slot")).groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), slot(F.col(doc_id).cast("long")).alias("slot"))
    return rows.withColumn("cell", cell).join(F.broadcast(bitmap), "cell", "left").select(
        "row", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)).alias("mark"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Documents (``id``) with the numbers (``lines``) of those lines that match an earlier one."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), "text").where("id is not null")
    survey = stored(_survey(docs), "survey")
    level, total = _rarity(survey)
    every = survey.where("set is not null").select("set", "id", "line")
    firsts = stored(every.groupBy("set").agg(F.min(F.struct("id", "line")).alias("first")), "firsts")
    rarity = spark.sparkContext.broadcast(level)
    groups = total // (4 * POSTINGS) + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            entries, wide = postings(part.column("text"), rarity.value)
            group = (mix(entries["word"]) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            wide = wide[np.argsort(group[entries["size"] >= LONG], kind="stable")]
            entries, (group, first) = entries[order], np.unique(group[order], return_index=True)
            ends = np.append(first, len(entries))
            wide_ends = np.append(0, np.cumsum(entries["size"] >= LONG))[ends]
            blocks = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x, cuts in ((entries, ends), (wide, wide_ends))]
            yield pa.RecordBatch.from_arrays([pa.array(group), *(pa.array(x, pa.binary()) for x in blocks)], ["group", "entries", "wide"])

    def link(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
        a, b = candidate_links(read("entries", POSTING), read("wide", np.uint64).reshape(-1, BLOCKS))
        return pa.table({"a": a, "b": b})

    candidates = docs.select("text").mapInArrow(post, "group long, entries binary, wide binary").groupBy("group").applyInArrow(link, "a long, b long")
    clusters = stored(
        components(candidates).join(firsts, F.col("id") == F.col("set")).select("first.id", "first.line", "component"), "clusters")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.column("text")
            found = lines(column, words(column))
            data = text_bytes(column)[0]
            texts = text_column(data, np.append(found.start, len(data)), pa.nulls(0, pa.string())) if len(found.row) else pa.array([], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(found.row)), pa.array(found.number), texts], ["id", "line", "text"])

    texts = marked(docs, clusters, "id").where("mark").select("row.id", "row.text").mapInArrow(cut, "id long, line long, text string")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / (TILE // 2)).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id", "line"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("tile")) | (F.col("tiles") == 1))
    # Lines of different clusters never match, so small clusters share a comparison.
    small, pack = F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(clusters.count() // PACK + 1))
    dealt = clusters.join(sizes, "component").withColumn("tile", tile).withColumn("other", F.explode(others)).select(
        "id", "line", F.when(small, pack).otherwise(F.col("component")).alias("group"),
        F.when(small, -1).otherwise(F.least("tile", "other")).alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("line", "ascending")])
        later = repeated(table.column("text").combine_chunks(), rarity.value)
        return table.select(["id", "line"]).filter(pa.array(later))

    near = dealt.join(texts, ["id", "line"]).groupBy("group", "low", "high").applyInArrow(compare, "id long, line long").distinct()
    equal = every.join(firsts, "set").where(F.struct("id", "line") > F.col("first")).select("id", "line")
    return equal.unionByName(near).groupBy("id").agg(F.sort_array(F.collect_set(F.col("line").cast("int"))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that match an earlier one, and without documents of which no line is left."""
    gone = stored(repeated_lines(docs, doc_id), "lines")
    flagged, row = marked(docs, gone, doc_id), F.col("row")
    touched = flagged.where("mark").join(gone.hint("shuffle_hash"), row[doc_id].cast("long") == F.col("id"), "left")
    kept = F.filter(F.split(row["text"], "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), row["text"]).otherwise(F.array_join(kept, "\n"))
    columns = lambda text: [(text if c == "text" else row[c]).alias(c) for c in docs.columns]
    cleaned = touched.where(F.col("lines").isNull() | (F.size(kept) > 0)).select(columns(text))
    return flagged.where("not mark").select(columns(row["text"])).unionByName(cleaned)
