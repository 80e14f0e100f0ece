"""Load the DuckDB statements that state what a job returns.

A statement may start with ``-- uses: name[, name]`` to pull in shared
``WITH`` clauses from ``_name.sql`` files in this folder; they are placed in
front of the statement's own ``WITH`` clauses.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    shared: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        for part in lines[0][len("-- uses:"):].split(","):
            shared.append((HERE / f"_{part.strip()}.sql").read_text().strip().rstrip(","))
        body = "\n".join(lines[1:]).strip()
        assert body.upper().startswith("WITH"), name
        body = body[4:].lstrip()
        return "WITH " + ",\n".join(shared) + ",\n" + body
    return text
