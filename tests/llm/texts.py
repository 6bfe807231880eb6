"""Small made-up documents and plain-Python word rules for the tests of this folder."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, id string, slot int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice("aeiou") + str(rng.randrange(400)) for _ in range(size))


def documents(seed: int = 1) -> list[tuple]:
    """Texts with exact, near and far copies, shared lines, and odd rows; two extra columns have clashing names."""
    rng = random.Random(seed)
    texts = [None, "", "  \n\n", "...", "One", "one two", "Ünï 漢字 é ok", sentence(rng, 9000)]
    for _ in range(12):
        base = "\n".join(sentence(rng, 30) for _ in range(5))
        changed = base.split(" ")
        for _ in range(rng.randrange(1, 12)):
            changed[rng.randrange(len(changed))] = "new"
        texts += [base, base, " ".join(changed), base.upper(), sentence(rng, 25) + "\n" + base.split("\n")[2]]
    return [(i, text, "en", "x", 7) for i, text in enumerate(texts)]
