"""Chat records of many layouts brought to one text format with a loss mask.

A record's fingerprint is the hash of its nested field paths. It selects one of the
declared mappings, which say where turns, roles and texts lie. Records of an unknown
layout keep their fingerprint and get no text, so new layouts show up in a count.

Each turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Inside roles and texts every ``<`` that backslashes
and ``|`` follow gets one more backslash (``<|`` becomes ``<\\|``), so control strings
in a text can't end its turn and reading back is exact. The loss mask covers what
assistants say. NULL roles and texts are empty.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
FORMATTED = "fingerprint string, formatted string, loss array<struct<start: long, end: long>>"


class Turns(NamedTuple):
    """A list of turns under ``field`` with the names of each turn's role and text."""

    field: str
    role: str
    text: str


class Fields(NamedTuple):
    """One user and one assistant turn from top-level fields; several user fields are joined by an empty line."""

    user: tuple[str, ...]
    assistant: str


#: Field paths of a layout and its mapping.
LAYOUTS = (
    (("turns[].role", "turns[].text", "turns[].turn"), Turns("turns", "role", "text")),
    (("messages[].content", "messages[].role"), Turns("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), Turns("conversations", "from", "value")),
    (("completion", "prompt"), Fields(("prompt",), "completion")),
    (("prompt", "response"), Fields(("prompt",), "response")),
    (("instruction", "output"), Fields(("instruction",), "output")),
    (("input", "instruction", "output"), Fields(("instruction", "input"), "output")),
)


def paths(value, at: str = "") -> set[str]:
    """The nested field paths of a JSON value; list items share the path ``[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(found: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(found): mapping for found, mapping in LAYOUTS}


def canonical(record: dict, mapping: Turns | Fields) -> list[tuple[str, str]]:
    """The record's turns as (role, text)."""
    if isinstance(mapping, Turns):
        turns = [(t.get(mapping.role) or "", t.get(mapping.text) or "") for t in record[mapping.field]]
        return [(ROLES.get(role, role), text) for role, text in turns]
    asked = "\n\n".join(record[f] for f in mapping.user if record[f])
    return [("user", asked), ("assistant", record[mapping.assistant] or "")]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text and the spans, in code points, that the loss covers."""
    parts, loss, size = [], [], 0
    for role, text in turns:
        # A line break ends the role, so those inside it are written as a control string of their own.
        head, body = START + escape(role).replace("\n", "<|n|>") + "\n", escape(text)
        if role == "assistant":
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = (turn.removeprefix(START).split("\n", 1) for turn in formatted.split(END)[:-1])
    return [(unescape(role.replace("<|n|>", "\n")), unescape(text)) for role, text in turns]


def format_chats(records: DataFrame, record_id: str = "id", record: str = "record") -> DataFrame:
    """Per JSON record: its layout's fingerprint, the formatted text and the loss spans; NULL for unknown layouts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("record"):
                try:
                    value = json.loads(text.as_py() or "null")
                except json.JSONDecodeError:
                    value = None
                mark = fingerprint(paths(value))
                known = MAPPINGS.get(mark)
                rows.append((mark, *(write_chat(canonical(value, known)) if known else (None, None))))
            kinds = (pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "fingerprint", "formatted", "loss"])

    kind = records.schema[record_id].dataType.simpleString()
    written = records.select(F.col(record_id).alias("id"), F.col(record).alias("record")).mapInArrow(write, f"id {kind}, {FORMATTED}")
    return written.withColumnRenamed("id", record_id)


def turns_as_records(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One JSON record per conversation from rows of ``turn``, ``role`` and ``text``, in the order of these columns."""
    gathered = turns.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return gathered.select(key, F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def chat_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns and loss text read back from formatted texts, as counts and SHA-256 digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns = read_chat(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                out.append((len(turns), digest(said), len(learned), digest(learned), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds))],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema[key].dataType.simpleString()
    rows = formatted.where("formatted is not null").select(F.col(key).alias("id"), "formatted", "loss")
    columns = f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(read, columns).withColumnRenamed("id", key)
