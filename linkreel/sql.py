"""Independent reference implementations of the queries in plain DuckDB SQL, used for testing.

Each package keeps its statements in its ``sql`` folder. A ``{{name}}`` placeholder expands to the
named statement as a subquery. Input tables must be registered as views with the same names.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_FOLDERS = sorted(Path(__file__).resolve().parent.glob("*/sql"))


def statement_names(extra_folders: Iterable[Path] = ()) -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return {
        path.stem
        for folder in [*extra_folders, *_SQL_FOLDERS]
        for path in folder.glob("*.sql")
    }


def render_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Load a statement and recursively expand its placeholders."""
    folders = [*extra_folders, *_SQL_FOLDERS]
    for folder in folders:
        path = folder / f"{name}.sql"
        if path.is_file():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{render_statement(match[1], folders)})",
                template,
            )
    raise LookupError(f"there is no statement named {name}")
