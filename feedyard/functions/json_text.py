"""A reader for JSON texts of any size and depth.

Spark's JSON functions refuse texts beyond limits on length, nesting, numbers and keys.
This reader walks through a text once and keeps only the open objects and lists, so
it decides by the text alone. It serves the rare texts that Spark's parser rejects.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r'[ \t\n\r]*+(?:(?P<mark>[][{},:])'
    r'|(?P<string>"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+")'
    r'|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
    r'|(?P<word>true|false|null)|(?P<end>\Z))')
WORDS = {"true": "boolean", "false": "boolean", "null": "null"}


def read(text: str) -> Iterator[tuple[int, str | None, str]]:
    """Every value of the text, outer ones first, as (depth, key, type).

    Values in lists have no key. Raises ValueError where the text is not exactly one
    JSON value or an object repeats a key.
    """
    keys: list[set[str] | None] = []  # of each open object; None for a list
    at, key, wanted = 0, None, "value"
    while True:
        token = TOKEN.match(text, at)
        if token is None:
            raise ValueError(f"no JSON at {at}")
        at, kind, part = token.end(), token.lastgroup, token[token.lastgroup]
        if wanted == "end":
            if kind == "end":
                return
        elif wanted in ("key", "key or }") and kind == "string":
            key = json.loads(part, strict=False) if "\\" in part else part[1:-1]
            if key in keys[-1]:
                raise ValueError(f"repeated key at {at}")
            keys[-1].add(key)
            wanted = ":"
            continue
        elif wanted == ":" and part == ":":
            wanted = "value"
            continue
        elif wanted == "more" and part == ",":
            wanted, key = "value" if keys[-1] is None else "key", None
            continue
        elif (wanted in ("more", "value or ]") and part == "]" and keys[-1] is None) or (
                wanted in ("more", "key or }") and part == "}" and keys[-1] is not None):
            keys.pop()
            wanted = "more" if keys else "end"
            continue
        elif wanted in ("value", "value or ]"):
            if part in ("{", "["):
                yield len(keys), key, "object" if part == "{" else "array"
                keys.append(set() if part == "{" else None)
                wanted, key = "key or }" if part == "{" else "value or ]", None
                continue
            if kind in ("string", "number", "word"):
                number = "decimal" if set(part) & set(".eE") else "integer"
                yield len(keys), key, {"string": "string", "number": number}.get(kind) or WORDS[part]
                wanted = "more" if keys else "end"
                continue
        raise ValueError(f"{part!r} at {at}")


def is_object(text: str | None) -> bool:
    """Whether the text is exactly one JSON object without repeated keys."""
    try:
        kinds = [kind for depth, _, kind in read(text or "") if depth == 0]
        return kinds == ["object"]
    except ValueError:
        return False


def element_fields(text: str | None, *path: str) -> Counter[tuple[str, str]]:
    """How often each (field, type) occurs among the objects in the list at ``path``; none if the text is no JSON."""
    found: Counter[tuple[str, str]] = Counter()
    reached = 0  # names of the path that the open objects follow
    try:
        for depth, key, kind in read(text or ""):
            reached = min(reached, max(depth - 1, 0))
            if 0 < depth <= len(path) and reached == depth - 1 and key == path[depth - 1] and kind == ("array" if depth == len(path) else "object"):
                reached = depth
            elif depth == len(path) + 2 and reached == len(path) and key is not None:
                found[key, kind] += 1
    except ValueError:
        return Counter()
    return found


@F.pandas_udf(T.BooleanType())
def is_object_of_any_size(texts: pd.Series) -> pd.Series:
    return texts.map(is_object).astype(bool)


FIELD_COUNTS = T.ArrayType(T.StructType([
    T.StructField("field_name", T.StringType()), T.StructField("json_type", T.StringType()), T.StructField("n", T.LongType())]))


def element_fields_of_any_size(texts: Column, *path: str) -> Column:
    """:func:`element_fields` as an array of ``field_name``, ``json_type`` and ``n``."""

    @F.pandas_udf(FIELD_COUNTS)
    def count(column: pd.Series) -> pd.Series:
        return column.map(lambda text: [{"field_name": f, "json_type": t, "n": n} for (f, t), n in element_fields(text, *path).items()])

    return count(texts)
