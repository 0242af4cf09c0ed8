"""DuckDB reference queries that define the expected results for the tests.

They share no code or configuration with the Spark queries. In a SQL file, `$name` references the
result of another file, and `$term(column)` expands a row-level macro from `terms/`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

_MACRO_PATTERN = re.compile(r"\$(\w+)\(([\w.]+)\)")
_RELATION_PATTERN = re.compile(r"\$([a-z_]+)")


def render_sql(name: str, *extra_dirs: Path) -> str:
    """Render the named SQL file as a single statement that depends only on the input tables."""
    sql_files = {
        path.stem: path
        for directory in (SQL_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def read_sql(stem: str) -> str:
        return sql_files[stem].read_text(encoding="utf-8")

    def register_cte(stem: str) -> str:
        if stem not in ctes:
            sql = _MACRO_PATTERN.sub(
                lambda match: f"({read_sql(match[1]).replace('$text', match[2])})",
                read_sql(stem),
            )
            ctes[stem] = _RELATION_PATTERN.sub(
                lambda match: register_cte(match[1]), sql
            )
        return f"_{stem}"

    final_cte = register_cte(name)
    cte_definitions = ",\n".join(f"_{stem} AS (\n{sql})" for stem, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {final_cte}"
