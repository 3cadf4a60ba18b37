"""SQL statements of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB statement over the input tables
registered as views under their names; tests compare it with the job.  A
statement may name another job's statement as ``{job}``; it is inlined.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name to its SQL statement."""
    folder = resources.files("lotwise.plans").joinpath("sql")
    raw = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    out = {}
    for name, text in raw.items():
        for other, body in raw.items():
            if other != name:
                text = text.replace("{" + other + "}", _strip_comments(body))
        out[name] = text
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
