"""Independent reference implementations in DuckDB SQL, used to test the queries.

A query's SQL lives in ``sql/<function name>.sql`` next to its module. A line such as
``-- uses: clean_records, clean_catalog`` declares dependencies, which are included as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("sql")


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_dir = Path(inspect.getfile(query)).with_name("sql")
    has_sql = (sql_dir / f"{query.__name__}.sql").exists()
    return load_named_sql(query.__name__, sql_dir) if has_sql else None


def load_named_sql(name: str, sql_dir: Path = _SHARED_SQL_DIR) -> str:
    """Combine the named statement and its dependencies into one query over the source tables."""
    files = {
        file.stem: file
        for directory in (_SHARED_SQL_DIR, sql_dir)
        for file in directory.iterdir()
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
