"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the landing tables as
views of the same names. The test suite runs them over the test tables and
compares the results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


_INCLUDE = re.compile(r"@([a-z_0-9]+)@")


def load(name: str) -> str:
    """The SQL of ``name`` with every ``@other@`` replaced by ``(SQL of other)``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def available() -> list[str]:
    """Job names with reference SQL; files starting with ``_`` are shared parts."""
    names = (p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if not n.startswith("_"))
