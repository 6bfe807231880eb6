"""Texts cut into space-led segments, the longest units that tokenizer pieces never span.

SentencePiece puts a space before every text and writes spaces as U+2581. In the
vocabularies supported here a piece holds that mark only at its start, so no piece
reaches over a change from text to space: a text's tokens are those of its segments
in turn, and equal segments need to be encoded only once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedyard.llm.words import run_keys, text_bytes

SPACE_MARK = "▁"


class Segments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    data: np.ndarray

    def texts(self, which: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        return [data[a:b].decode() for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]


def check_pieces(pieces: list[str]) -> None:
    """Refuse vocabularies with a piece that joins a space to the text before it."""
    wrong = next((p for p in pieces if SPACE_MARK in p.lstrip(SPACE_MARK)), None)
    if wrong is not None:
        raise ValueError(f"piece {wrong!r} reaches over a space; texts can't be cut at spaces")


def segments(column: pa.Array) -> Segments:
    """Runs of spaces with the text up to the next space; every non-empty text first gets a space in front."""
    if b"\xe2\x96\x81" in text_bytes(column)[0].tobytes():
        column = pc.replace_substring(column, SPACE_MARK, " ")
    raw, offsets = text_bytes(column)
    filled = np.flatnonzero(np.diff(offsets))
    data = np.insert(raw, offsets[filled], ord(" "))
    begins = offsets[filled] + np.arange(len(filled))
    space = data == ord(" ")
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[begins] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(data))
    row = filled[np.searchsorted(begins, start, "right") - 1]
    return Segments(row, start, end, run_keys(data, start, end), data)
