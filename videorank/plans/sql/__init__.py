"""Reference SQL for the table-level jobs, one ``<job>.sql`` file per job, written for DuckDB.

Each statement reads the tables as views named like the tables and states, independently of the
Spark code, what the job returns for the default parameters (as of 2016-12-27, seed 0). Files whose
names start with ``_`` are shared building blocks: ``{ranked}`` expands to the ranking steps over
``videos`` (``{ranked:<name>}`` over another relation), ``{records}`` to rendering and routing,
``{latest}`` to the latest version per video and ``{merged}`` to the stats-feed merge.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _part(name: str) -> str:
    text = (HERE / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def expand(text: str) -> str:
    """Expand the ``{...}`` building blocks of a statement."""

    def ranked(match: re.Match) -> str:
        return _part("ranked").replace("{source}", match.group(1) or "videos")

    text = re.sub(r"\{ranked(?::(\w+))?\}", ranked, text)
    for name in ("records", "latest", "merged"):
        text = text.replace("{" + name + "}", _part(name))
    return text


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job with a reference statement."""
    return {p.stem: expand(p.read_text()) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
