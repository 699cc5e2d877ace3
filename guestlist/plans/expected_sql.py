"""Load the DuckDB SQL that defines a query's expected result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_expected_sql(query: Callable) -> str | None:
    """Load ``<query name>.sql`` from the query's directory, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(sql: str) -> str:
    """Prepend CTEs for the shared relations listed in ``-- uses:`` lines, including transitive dependencies."""
    relations: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name in line.split(", "):
                definition = (_SHARED_SQL_DIR / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(definition)
                relations.setdefault(name, definition)

    collect_dependencies(sql)
    if not relations:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
