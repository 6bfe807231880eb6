"""SentencePiece BPE encoding and decoding by suffix-array matching.

Each batch's different segments are joined to one text with a suffix array. Every
piece of the vocabulary is binary-searched for the range of suffixes that start
with it, which gives an edge per occurrence. The edges are sorted by the position
where they end and relaxed in that order.

Byte-pair encoding has a local test for a valid result: two neighbouring tokens
stand if no merge across their border would have come before the merges that
formed them. Every prefix of a text has exactly one valid last token, so the first
edge that stands after the token before it settles its position. Characters
without a piece become byte pieces.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedyard.llm.fm_index import suffix_array
from feedyard.llm.segments import SPACE_MARK, check_pieces, segments
from feedyard.llm.words import slices, text_bytes, text_column

REMEMBERED = 1_500_000
BATCH_BYTES = 6 << 20
NEVER = 1 << 40
PAIR_BITS = 22


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The integers ``start[i], start[i] + 1, ...``, ``count[i]`` of them, for every i in turn."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)


class Vocabulary:
    """Pieces of a BPE model with the merges that form them."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        names = sp.id_to_piece(list(range(size)))
        check_pieces(names)
        usable = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.size, self.number = size, {names[i]: i for i in usable}
        self.by_byte = np.full(256, sp.unk_id())
        self.bytes = [b""] * size
        for i in usable:
            self.bytes[i] = names[i].replace(SPACE_MARK, " ").encode()
        for value in range(256):
            i = sp.piece_to_id(f"<0x{value:02X}>")
            if sp.is_byte(i):
                self.by_byte[value], self.bytes[i] = i, bytes([value])
        self.width = np.array([len(b) for b in self.bytes])
        self.at = np.cumsum(self.width) - self.width
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)

        order = np.full(size + 1, NEVER)
        order[sorted(usable, key=lambda i: -sp.get_score(i))] = np.arange(len(usable))
        # The last entry stands for a character without a piece.
        self.formed, self.left, self.right = np.full(size + 1, -1), np.full(size + 1, size), np.full(size + 1, size)
        splits = [(a, b, i) for p, i in self.number.items() for k in range(1, len(p))
                  if (a := self.number.get(p[:k])) is not None and (b := self.number.get(p[k:])) is not None]
        splits = np.array(splits or np.empty((0, 3)), np.int64).reshape(-1, 3)
        pair = splits[:, 0] * (size + 1) + splits[:, 1]
        by_pair = np.argsort(pair)
        self.pair, self.merge = np.append(pair[by_pair], 1 << 62), np.append(order[splits[by_pair, 2]], NEVER)
        slot = self._slot(self.pair)
        self.entry = np.full(1 << PAIR_BITS, -1, np.int32)
        self.entry[slot] = np.arange(len(slot))
        self.crowded = np.bincount(slot.astype(np.int64), minlength=1 << PAIR_BITS) > 1
        reachable = np.zeros(size + 1, bool)
        length = np.array([len(names[i]) for i in range(size)])
        reachable[[i for i in usable if length[i] == 1]] = True
        for n in range(2, int(length[usable].max(initial=1)) + 1):
            a, b, whole = splits[length[splits[:, 2]] == n].T
            stands = reachable[a] & reachable[b] & self.stands(a, b, whole=True)
            self.left[whole[stands]], self.right[whole[stands]] = a[stands], b[stands]
            self.formed[whole[stands]] = order[whole[stands]]
            reachable[whole[stands]] = True
        self.pieces = np.array([i for i in usable if reachable[i]])
        self.length = length[self.pieces]
        self.longest = int(self.length.max(initial=1))
        self.codes = np.full((len(self.pieces), self.longest), -1)
        inside = np.arange(self.longest) < self.length[:, None]
        self.codes[inside] = code_points([names[i].replace(SPACE_MARK, " ") for i in self.pieces])

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        """Place of a pair in the hash table of merges."""
        return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)

    def _merges_before(self, a: np.ndarray, b: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Whether ``a`` and ``b`` form a piece whose merge comes before ``order``."""
        pair = a * (self.size + 1) + b
        slot = self._slot(pair)
        at = self.entry[slot]
        known = np.flatnonzero(at >= 0)
        at, pair = at[known], pair[known]
        other = np.flatnonzero((self.pair[at] != pair) & self.crowded[slot[known]])
        at[other] = np.searchsorted(self.pair, pair[other])
        result = np.zeros(len(a), bool)
        result[known] = (self.pair[at] == pair) & (self.merge[at] < order[known])
        return result

    def stands(self, a: np.ndarray, b: np.ndarray, whole: bool = False) -> np.ndarray:
        """Whether BPE leaves the border between neighbours ``a`` and ``b``; ``whole``: until they merge into one."""
        result, open_ = np.ones(len(a), bool), np.arange(len(a))
        before = np.full(len(a), 0 if whole else NEVER)
        while open_.size:
            crossed = self._merges_before(a, b, before)
            result[open_[crossed]] = False
            made_a, made_b = self.formed[a], self.formed[b]
            # Undo the later of the two merges; of equal ones the left came first.
            undo_a = made_a > made_b
            before = np.where(undo_a, made_a, made_b + 1)
            more = ~crossed & (np.maximum(made_a, made_b) >= 0)
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            before, open_ = before[more], open_[more]
        return result

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end, length, piece) of every occurrence of a piece, by end and the longest first."""
        suffixes = suffix_array(np.unique(text, return_inverse=True)[1], self.longest)
        padded = np.concatenate((text, np.full(self.longest, -1)))
        low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(text))
        for i in range(self.longest):
            live = np.flatnonzero((self.length > i) & (low < high))
            bounds = []
            for after in (0, 1):
                a, b = low[live].copy(), high[live].copy()
                while (going := np.flatnonzero(a < b)).size:
                    middle = (a[going] + b[going]) // 2
                    less = padded[suffixes[middle] + i] < self.codes[live[going], i] + after
                    a[going], b[going] = np.where(less, middle + 1, a[going]), np.where(less, b[going], middle)
                bounds.append(a)
            low[live], high[live] = bounds
        count = high - low
        length = np.repeat(self.length, count)
        key = suffixes[ranges(low, count)] + length
        key = np.sort(((key * 64 + 63 - length) << 20) | np.repeat(self.pieces, count))
        return key >> 26, 63 - ((key >> 20) & 63), key & ((1 << 20) - 1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (segments with their leading space) in one array, and how many each has."""
        text = code_points([t + "\0" for t in texts])
        size = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(size + 1) - size - 1
        starts = np.zeros(len(text) + 1, bool)
        starts[begin] = True
        end, length, piece = self.edges(text)
        first = np.searchsorted(end, np.arange(len(text) + 2))
        last = np.full(len(text) + 1, self.size)  # the token that ends at each position
        back = np.ones(len(text) + 1, np.int64)  # and its length
        words = np.flatnonzero(size > 0)
        for step in range(1, int(size.max(initial=0)) + 1):
            words = words[size[words] >= step]
            at = begin[words] + step
            edge, stop = first[at], first[at + 1]
            while True:
                more = edge < stop
                at, edge, stop = at[more], edge[more], stop[more]
                if not at.size:
                    break
                start = at - length[edge]
                fits = starts[start]
                inner = np.flatnonzero(~fits)
                fits[inner] = self.stands(last[start[inner]], piece[edge[inner]])
                last[at[fits]], back[at[fits]] = piece[edge[fits]], length[edge[fits]]
                at, edge, stop = at[~fits], edge[~fits] + 1, stop[~fits]
        on_path = np.zeros(len(text) + 1, bool)
        at = (begin + size)[size > 0]
        while at.size:
            on_path[at] = True
            at = at - back[at]
            at = at[~starts[at]]
        ends = np.flatnonzero(on_path)
        ids, owner = last[ends], np.searchsorted(begin, ends - 1, "right") - 1
        unknown = np.flatnonzero(ids == self.size)
        if unknown.size:
            spelled = [chr(c).encode() for c in text[ends[unknown] - 1]]
            count = np.ones(len(ids), np.int64)
            count[unknown] = [len(s) for s in spelled]
            places = ranges((np.cumsum(count) - count)[unknown], count[unknown])
            ids, owner = np.repeat(ids, count), np.repeat(owner, count)
            ids[places] = self.by_byte[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.bincount(owner, minlength=len(texts))


class Codec:
    """Encodes and decodes string columns; up to about ``REMEMBERED`` segments are remembered."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self._forget()

    def _forget(self) -> None:
        self.key, self.slot = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.start, self.count, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and how many each text has."""
        found = segments(column)
        key, first, which = np.unique(found.key, return_index=True, return_inverse=True)
        if len(self.key) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.key, key)
        new = np.append(self.key, 0)[at] != key if len(self.key) else np.ones(len(key), bool)
        if new.any():
            ids, count = self.vocabulary.encode(found.texts(first[new]))
            slots = np.arange(len(self.start), len(self.start) + len(count))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(count) - count)
            self.count, self.ids = np.append(self.count, count), np.append(self.ids, ids.astype(np.int32))
            self.key, self.slot = np.insert(self.key, at[new], key[new]), np.insert(self.slot, at[new], slots)
        slot = self.slot[np.searchsorted(self.key, key)][which]
        count = self.count[slot]
        return self.ids[ranges(self.start[slot], count)], np.bincount(found.row, count, minlength=len(column)).astype(np.int64)

    def decode(self, ids: np.ndarray, count: np.ndarray, like: pa.Array) -> pa.Array:
        """The texts of token ids, ``count`` for each row; NULL where ``like`` is."""
        v = self.vocabulary
        width = v.width[ids]
        data = v.joined[ranges(v.at[ids], width)]
        ends = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(count)))]
        keep = np.ones(len(data), bool)
        keep[ends[:-1][count > 0]] = False  # the space put before every text
        return text_column(data[keep], np.concatenate(([0], np.cumsum(keep)))[ends], like)


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a Python worker, which the tasks that it runs in turn share."""
    return Codec(model)


def encode_texts(docs: DataFrame, model_path: str, doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``n_tokens``, ``token_ids`` and whether decoding them gives the text back.

    Only texts that hold U+2581 itself, which decodes to a space, do not come back.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = codec(shared.value)
        for part in slices(batches, limit=BATCH_BYTES):
            column = part.column("text")
            ids, count = worker.encode(column)
            again, offsets = text_bytes(worker.decode(ids, count, column))
            data, ends = text_bytes(column)
            same = offsets[1:] - offsets[:-1] == ends[1:] - ends[:-1]
            if not (same.all() and np.array_equal(again, data)):
                same &= [np.array_equal(again[a:b], data[c:d]) for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:])]
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count))).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(count), tokens, pa.array(same)], ["id", "n_tokens", "token_ids", "restored"])

    kind = docs.schema[doc_id].dataType.simpleString()
    encoded = docs.select(F.col(doc_id).alias("id"), "text").mapInArrow(
        encode, f"id {kind}, n_tokens long, token_ids array<int>, restored boolean")
    return encoded.withColumnRenamed("id", doc_id)
