"""Load the reference SQL that the tests use to verify the predefined queries.

A query's reference SQL is in `sql/<function name>.sql` next to its module. It targets DuckDB and
reads views named after the inputs. A first-line directive `-- uses: plans/cleaned_arrivals`
prepends the CTEs defined in `plans/sql/cleaned_arrivals.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"\A-- uses: (\w+)/(\w+)\n")


def _get_sql_path(query: Callable, name: str | None = None) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"


def _resolve_shared_definitions(sql: str) -> list[str]:
    directive = _USES_DIRECTIVE_PATTERN.match(sql)
    if not directive:
        return []
    cte_sql = (_PACKAGE_DIR / directive[1] / "sql" / f"{directive[2]}.sql").read_text(
        "utf-8"
    )
    return [
        *_resolve_shared_definitions(cte_sql),
        _USES_DIRECTIVE_PATTERN.sub("", cte_sql).strip(),
    ]


def has_sql(query: Callable) -> bool:
    """Return whether `query` has a reference SQL file."""
    return _get_sql_path(query).exists()


def load_sql(query: Callable, name: str | None = None) -> str:
    """Load the reference SQL for `query`, or the sibling file `name`, with shared CTEs inlined."""
    sql = _get_sql_path(query, name).read_text("utf-8")
    ctes = _resolve_shared_definitions(sql)
    body = _USES_DIRECTIVE_PATTERN.sub("", sql)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"
