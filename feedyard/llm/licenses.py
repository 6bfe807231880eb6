"""License phrases and notices in texts, found by votes for diagonals.

Every run of two words of a text is joined with the places of the same run in the
templates. Runs of one occurrence share a diagonal: their place in the text minus their
place in the template.

A phrase must occur word for word: it is found where one diagonal holds all of its words.
A notice may have words inserted, changed or left out, which moves its runs to another
diagonal nearby. So diagonals at most ``SHIFT`` apart are merged to one span, which is
then verified: at least ``SHARE`` of the notice's words stand on its diagonals, among them
those that tell it from other licenses, and no word that names another one lies within.

Documents need an id and a ``text`` column. NULL and empty texts have no words and
no notices. Rows with equal ids are kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.storage import stored
from feedyard.llm.words import grams, row_counts, slices, words

SHIFT = 3
SHARE = 0.8
# Single words are looked up only this close to a run of a template, of which none is longer.
REACH = 63


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False  # a phrase must occur word for word
    needed: str = ""  # words of a notice that can't be missing
    others: str = ""  # words that make it the notice of another license


TEMPLATES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
    Template("cc", "licensed under cc", True),
    Template("reserved", "all rights reserved", True),
    Template("apache-2.0", "licensed under the apache license version 2 0", needed="apache 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", needed="3",
             others="lesser library affero"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
)
BASE_LABELS = ("mit", "apache", "gpl")


def _places(templates: tuple[Template, ...]) -> list[tuple[int, int, int, int]]:
    """(hash, template number, place, words) of every run of two words, and of every needed word.

    Words of other licenses have the place -1.
    """
    rows = []
    for number, template in enumerate(templates):
        found, keys = words(pa.array([template.text])), lambda text: words(pa.array([text])).key.view(np.int64).tolist()
        assert len(found.key) <= REACH, template.label
        rows += [(k, number, a, 2) for k, a in zip(*(x.view(np.int64).tolist() for x in grams(found, 2)))]
        needed = set(keys(template.needed))
        rows += [(k, number, a, 1) for a, k in enumerate(keys(template.text)) if k in needed]
        rows += [(k, number, -1, 1) for k in keys(template.others)]
    return rows


def license_spans(docs: DataFrame, doc_id: str = "doc_id", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document ``n_words`` and ``spans``: label, first word, last word and share of the template found."""
    places = _places(templates)
    runs, singles = (np.unique(np.array([p[0] for p in places if p[3] == size], np.int64)).view(np.uint64) for size in (2, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = words(part.column("text"))
            count = row_counts(found.row, part.num_rows)
            key, at = grams(found, 2)
            hit = np.isin(key, runs)
            key, at = key[hit], at[hit]
            one = np.flatnonzero(np.isin(found.key, singles))
            one = one[np.searchsorted(at, one - REACH) < np.searchsorted(at, one + REACH, "right")]
            key, at = np.concatenate((key, found.key[one])), np.concatenate((at, one))
            order = np.argsort(at, kind="stable")
            key, at = key[order], at[order]
            row = found.row[at]
            hits = pa.StructArray.from_arrays([pa.array(key.view(np.int64)), pa.array(at - (np.cumsum(count) - count)[row])], ["run", "at"])
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(count), pa.ListArray.from_arrays(ends, hits)], ["id", "n_words", "hits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scanned = docs.select(F.col(doc_id).alias("id"), "text").mapInArrow(scan, f"id {kind}, n_words long, hits array<struct<run: long, at: long>>")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")

    spark, full = docs.sparkSession, lambda text: len(words(pa.array([text])).key)
    mask = lambda t: sum(1 << place for k, n, place, size in places if n == t and size == 1 and place >= 0)
    place = spark.createDataFrame(places, "run long, template int, place int, size int")
    known = spark.createDataFrame(
        [(n, t.label, full(t.text), 0 if t.phrase else SHIFT, 1.0 if t.phrase else SHARE, mask(n)) for n, t in enumerate(templates)],
        "template int, label string, length int, shift int, least double, needed long")
    votes = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(F.broadcast(place), "run")
    covered = F.expr("shiftleft(if(size = 2, 3L, 1L), place)")
    diagonals = votes.where("place >= 0").groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(covered).alias("words"), F.min("at").alias("first"), F.max(F.col("at") + F.col("size") - 1).alias("last"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("shift")
    merged = diagonals.join(F.broadcast(known), "template").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "span", F.sum("apart").over(along)).groupBy("row", *known.columns, "span").agg(
        F.bit_or("words").alias("words"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.bit_count("words") / F.col("length")
    spans = merged.where((share >= F.col("least")) & (F.col("words").bitwiseAND(F.col("needed")) == F.col("needed")))
    named = votes.where("place < 0").select("row", "template", "at")
    spans = spans.join(named, ["row", "template"], "left").groupBy("row", "template", "label", "first", "last", share.alias("share")).agg(
        F.coalesce(F.bool_or(F.col("at").between(F.col("first"), F.col("last"))), F.lit(False)).alias("other")).where("not other")
    by_row = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "label", F.col("first").alias("first_word"), F.col("last").alias("last_word"), "share"))).alias("spans"))
    return scanned.join(by_row, "row", "left").select(F.col("id").alias(doc_id), "n_words", F.coalesce("spans", F.array()).alias("spans"))


def license_report(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document: places of the base phrases, their first and last start, labels and the best share found."""
    base = F.filter("spans", lambda s: s["label"].isin(*BASE_LABELS))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return license_spans(docs, doc_id).select(
        doc_id, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
