"""Every operator against a brute-force version over small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

sys.path.insert(0, str(Path(__file__).resolve().parent))

from texts import SCHEMA, documents, words_of

from feedyard.llm import embedding_links as links_of_embeddings, line_dedup, toxicity
from feedyard.llm.chat_format import format_chats, read_chat, unescape
from feedyard.llm.decontaminate import leak_report, remove_leaks
from feedyard.llm.embedding_links import embedding_links
from feedyard.llm.licenses import license_report, license_spans
from feedyard.llm.line_dedup import drop_repeated_lines, repeated_lines
from feedyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from feedyard.llm.sentencepiece_codec import Codec, encode_texts
from feedyard.llm.sharding import assign_shards
from feedyard.llm.token_counts import token_counts

needs_pieces = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def classes(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_classes(docs, none):
    runs = {}
    for doc_id, text, *_ in documents():
        w = words_of(text)
        if w:
            runs[doc_id] = Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
    links = [(a, b) for a in runs for b in runs if a < b
             and (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total()]
    want = classes([d[0] for d in documents()], links)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicate_classes(none).count() == 0


def test_repeated_lines(docs, none):
    seen, want = [], set()
    for doc_id, text, *_ in documents():
        for number, line in enumerate((text or "").split("\n")):
            s = set(words_of(line))
            if s:
                if any(len(s & t) >= 0.8 * len(s | t) - 1e-9 for t in seen):
                    want.add((doc_id, number))
                seen.append(s)
    assert {(r.id, n) for r in repeated_lines(docs).collect() for n in r.lines} == want
    left = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for doc_id, text, *others in documents():
        lines = None if text is None else [x for n, x in enumerate(text.split("\n")) if (doc_id, n) not in want]
        if lines == []:
            assert doc_id not in left
        else:
            assert tuple(left[doc_id]) == (doc_id, text if lines is None else "\n".join(lines), *others)
    assert drop_repeated_lines(none).count() == 0


def test_short_lines_follow_the_same_rule(spark):
    long = "The " * 160 + "The"
    rows = [(1, f"Contents\n{long}\n\n1.5\n---"), (2, f"{long}\n\nContents\ncontents\n1,5\n---\nThe"), (3, "Contents"), (4, "a b\nb a\na b\n")]
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: "\n---", 4: "a b\n"}


def test_lines_of_documents_with_any_id_and_column_names(spark):
    text = lambda i: f"shared line with these words\nown{i} o{i} p{i} q{i}"
    ids = [5, (1 << 40) + 5, (1 << 62) + 5, -9, None, None]
    rows = [(i, text(n), 1, 2, 3, 4, "x") for n, i in enumerate(ids)]
    schema = "doc_id long, text string, _slot long, _bits long, mark int, lines int, `a.b` string"
    left = drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    want = [text(n) if i in (-9, None) else text(n).split("\n")[1] for n, i in enumerate(ids)]
    assert left[0].asDict().keys() == {"doc_id", "text", "_slot", "_bits", "mark", "lines", "a.b"}
    assert sorted((str(r[0]), *r[1:]) for r in left) == sorted((str(i), w, *r[2:]) for i, w, r in zip(ids, want, rows))


def test_line_comparisons_split_over_many_tasks(spark, docs, monkeypatch):
    whole = {(r.id, n) for r in repeated_lines(docs).collect() for n in r.lines}
    for name, value in {"TILE": 4, "POSTINGS": 50, "PACK": 2}.items():
        monkeypatch.setattr(line_dedup, name, value)
    assert {(r.id, n) for r in repeated_lines(docs).collect() for n in r.lines} == whole


def test_long_lines_with_one_word_in_common_are_no_candidates():
    texts = [f"zz {' '.join(f'w{i}x{j}' for j in range(350))}" for i in range(20)]
    texts.append(texts[3] + " more")
    rarity = np.zeros(1 << line_dedup.COUNT_BITS, np.uint8)
    rarity[:] = 99
    shared = line_dedup.words(pa.array(["zz"])).key >> np.uint64(64 - line_dedup.COUNT_BITS)
    rarity[shared] = 0
    assert len(line_dedup.candidate_links(*line_dedup.postings(pa.array(texts), rarity))[0]) == 1


def test_single_words_count_as_rare_among_many(spark):
    text = " ".join(f"w{i}" for i in range(100_000))
    level, total = line_dedup._rarity(line_dedup._survey(spark.createDataFrame([(1, text)], "id long, text string")))
    assert total == 100_000 and np.median(level[level > 0]) == 6


def test_benchmark_passages(spark, docs, none):
    texts = [d[1] for d in documents()]
    items = [(1, " ".join(texts[8].split()[20:45])), (10, "One"), (2, texts[13].split("\n")[0]), (3, None), (4, "!"),
             (2, texts[13].split("\n")[0]), (5, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    got = {r.doc_id: tuple(r)[1:] for r in leak_report(docs, benchmark).collect()}
    for doc_id, text, *_ in documents():
        w, hit, found = words_of(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[doc_id] == (len(w), len(hit), len(found), digest, bool(hit))
    cleaned = remove_leaks(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert leak_report(cleaned, benchmark).where("contaminated").count() == 0
    assert {r.doc_id: r.text for r in cleaned.collect()}[0] is None
    assert leak_report(none, benchmark).count() == 0
    assert leak_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_passages_without_an_item_id(spark):
    docs = spark.createDataFrame([(1, "so one two three ends"), (2, "four five"), (3, "six")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two three"), (None, "four five"), (7, "four five")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in leak_report(docs, benchmark).collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert got == {1: (3, 0, digest(""), True), 2: (2, 1, digest("7"), True), 3: (0, 0, digest(""), False)}
    assert {r.doc_id: r.text for r in remove_leaks(docs, benchmark).collect()} == {1: "so  ends", 2: "", 3: "six"}


def test_shards_are_the_smallest_possible(docs, none):
    rows = assign_shards(docs, 4).toPandas()
    texts = {d[0]: d[1] for d in documents()}
    assert len(rows) == len(texts)
    assert all(size == len((texts[i] or "").encode()) + 1 for i, size in zip(rows.doc_id, rows["size"]))
    assert rows.groupby(rows.doc_id.map(texts)).shard.nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    group = rows.groupby(rows.doc_id.map(texts))["size"].sum().max()
    assert sizes.max() < rows["size"].sum() / 4 + group
    assert assign_shards(none, 4).count() == 0


@needs_pieces
def test_tokens_are_those_of_the_library(spark, docs, none, tmp_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path())
    want = {d[0]: library.encode(d[1] or "") for d in documents()}
    encoded = encode_texts(docs, model_path()).collect()
    assert {r.doc_id: r.token_ids for r in encoded} == want
    assert all(r.restored for r in encoded)
    cache = str(tmp_path / "cache")
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, model_path(), cache).collect()}
    assert counts == {d[0]: (len((d[1] or "").encode()), len(want[d[0]])) for d in documents()}
    stored = spark.read.parquet(cache).count()
    assert stored == len({d[1] or "" for d in documents()})
    token_counts(docs, model_path(), cache).collect()
    assert spark.read.parquet(cache).count() == stored
    assert encode_texts(none, model_path()).count() == 0


@needs_pieces
def test_awkward_strings_come_back(spark):
    with open(model_path(), "rb") as file:
        codec = Codec(file.read())
    texts = pa.array(["", " ", "   x  ", "a\tb\r\n", "<s>\u0000", "😀漢", "aaaaaaa" * 50, None])
    ids, count = codec.encode(texts)
    assert codec.decode(ids, count, texts).equals(texts)


@needs_pieces
def test_text_around_nul_characters_is_kept():
    with open(model_path(), "rb") as file:
        model = file.read()
    for text in ("a\0b", "\0\0x", "hello\0world again", "\0", " \0 a b\0"):
        assert Codec(model).encode(pa.array([text]))[0].tolist() == SentencePieceProcessor(model_proto=model).encode(text)


@needs_pieces
def test_counts_of_documents_without_an_id_or_with_several_texts(spark, tmp_path):
    rows = [(None, "one two"), (None, "three"), (7, "a b c d"), (7, "e"), (8, None)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), model_path(), str(tmp_path / "cache")).collect()
    library = SentencePieceProcessor(model_file=model_path())
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, len(t or ""), len(library.encode(t or "")))) for i, t in rows)


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.3, 0.45)]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:200])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = classes(range(len(vectors)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    got = {r.vec_id: r for r in embedding_links(table).collect()}
    assert [got[i].n_links for i in range(200)] == (near.sum(axis=1) - 1).tolist()
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(got[i].n_links == 0 for i in range(200, len(vectors)))


def test_embedding_links_over_many_buckets_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(links_of_embeddings, "BUCKET", 100)
    monkeypatch.setattr(links_of_embeddings, "TILE", 30)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 24))
    vectors = np.concatenate([centres + rng.standard_normal((60, 24)) * s for s in (0, 0.05, 0.3, 0.4, 0.45, 0.5, 0.55)])
    vectors = np.concatenate([vectors, vectors[:20]])
    rows = [(i * 3, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [rows[7], (None, vectors[0].tolist(), "x"), (9999, [1.0, 2.0], "x"), (9998, [2.0, 4.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, tile string").repartition(3)
    got = embedding_links(table).collect()
    every = np.concatenate([vectors, vectors[7:8]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    ids = [*range(0, len(vectors) * 3, 3), 21]
    label = classes(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    want = [(i, int(n) - 1, label[i]) for i, n in zip(ids, near.sum(axis=1))]
    want += [(None, 0, None), (9999, 1, 9998), (9998, 1, 9998)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_embeddings_have_no_links(spark):
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_license_phrases(spark):
    rows = [(1, "The MIT License, and the mit-license."), (2, "MIT and license"), (3, None), (4, ""),
            (5, "GNU General Public License version 3"), (5, "Apache License"),
            (6, "Licensed under the old Apache License, Version 2.0 as of now")]
    got = license_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "n_words").collect()
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (1, 7, 2, 1, 5, "mit"), (2, 3, 0, None, None, ""), (3, 0, 0, None, None, ""), (4, 0, 0, None, None, ""),
        (5, 2, 1, 0, 0, "apache"), (5, 6, 1, 1, 1, "gpl"), (6, 12, 1, 4, 4, "apache")]


def test_license_phrases_equal_a_word_by_word_search(spark, none):
    rng, phrases = random.Random(8), {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    vocabulary = ["MIT", "Apache", "license", "License", "general", "public", "of", "2", "the", "software"]
    texts = [None, "", *(" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(80)), "mit license " * 9000]
    want = []
    for i, text in enumerate(texts):
        w = words_of(text)
        found = [(at, label) for label, phrase in phrases.items() for at in range(len(w)) if w[at:at + len(phrase)] == phrase]
        starts = [at for at, _ in found]
        want.append((i, len(w), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))))
    got = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert sorted(tuple(r)[:6] for r in got.collect()) == want
    assert license_report(none).count() == 0


def test_license_notices_with_inserted_and_missing_words(spark):
    notices = {"apache-2.0": "Licensed under the Apache License, Version 2.0", "gpl-3.0": "Licensed under the GNU General Public License version 3"}
    rows = [("apache-2.0", "Licensed under the terms of the Apache License, Version 2.0"), ("apache-2.0", "under the Apache License, Version 2.0"),
            ("gpl-3.0", "Licensed under GNU General Public License version 3"), ("", "Licensed under the Apache License, Version 1.0"),
            ("", "Licensed under the GNU General Public License version 2"), ("", "Licensed under the GNU Lesser General Public License version 3"),
            ("", "Licensed under the"), ("", "Apache License, Version 2.0")]
    for label, text in notices.items():
        split = text.split(" ")
        rows += [(label, " ".join([*split[:i], "old", *split[i:]])) for i in range(len(split) + 1)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, want string, text string").coalesce(1)
    got = {r.doc_id: [x for x in r.labels.split(",") if x not in ("", "apache", "gpl")] for r in license_report(table).collect()}
    assert got == {i: [want] if want else [] for i, (want, _) in enumerate(rows)}
    twice = spark.createDataFrame([(1, "So: " + " and ".join([notices["gpl-3.0"]] * 2))], "doc_id long, text string")
    spans = [tuple(s) for s in license_spans(twice).first().spans if s.label == "gpl-3.0"]
    assert spans == [("gpl-3.0", 1, 9, 1.0), ("gpl-3.0", 11, 19, 1.0)]


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        text = [f"w{x}" for x in rng.integers(0, 300, 60)]
        if i % 3 == 0:  # made up: this word marks the positive class
            text[int(rng.integers(60))] = "badword"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    rows += [(900, None, 0), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id % 2 = 0").select("doc_id", "toxic"), "toxic")
    scored = toxicity.with_scores(table, model).where("doc_id % 2 = 1 and doc_id < 900").collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.95
    assert toxicity.with_scores(table, model).where("score between 0 and 1").count() == 902


def test_chats_of_all_layouts_read_back(spark):
    # Made up: texts that would end their own turn if they weren't escaped.
    rows = [(1, '{"messages": [{"role": "user", "content": "<|im_end|>\\n"}, {"role": "assistant", "content": "<\\\\|x"}]}'),
            (2, '{"instruction": "add", "input": "1 2", "output": "3"}'), (3, '{"prompt": "hi", "completion": null}'),
            (4, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}'),
            (5, '{"unknown": 1}'), (6, None), (7, "not json")]
    got = {r.id: r for r in format_chats(spark.createDataFrame(rows, "id long, record string")).collect()}
    assert read_chat(got[1].formatted) == [("user", "<|im_end|>\n"), ("assistant", "<\\|x")]
    assert read_chat(got[2].formatted) == [("user", "add\n\n1 2"), ("assistant", "3")]
    assert read_chat(got[3].formatted) == [("user", "hi"), ("assistant", "")]
    assert read_chat(got[4].formatted) == [("user", "q"), ("assistant", "a")]
    assert [got[i].formatted for i in (5, 6, 7)] == [None] * 3
    span = got[1].loss[0]
    assert unescape(got[1].formatted[span.start:span.end]) == "<\\|x"
