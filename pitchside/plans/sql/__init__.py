"""DuckDB statements of what the queries return, one ``.sql`` file per query.

Each file states a query's result over views named after the stored tables
(``match_log``, ``knockout_ties``, ...). They are independent statements of
the same rules, used to check the Spark jobs on small tables. Shared parts
(the rating fold, the feature table, deduplicated ties, parsed odds
documents) live in ``_name.sqlpart`` files and are included with
``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, str]:
    return {
        entry.name: entry.read_text(encoding="utf-8")
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith((".sql", ".sqlpart"))
    }


def _expand(text: str, parts: dict[str, str], depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("SQL includes nest too deeply")
    return _INCLUDE.sub(lambda m: _expand(parts[m.group(1)], parts, depth + 1), text)


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    files = _files()
    parts = {name[1: -len(".sqlpart")]: text.strip() for name, text in files.items() if name.endswith(".sqlpart")}
    return {
        name[: -len(".sql")]: _expand(text, parts)
        for name, text in sorted(files.items())
        if name.endswith(".sql")
    }
