"""Reference SQL definitions for validating job results in DuckDB.

Each `NAME.sql` is stored next to the equivalent Spark implementation and favors clarity over
scalability. A `-- uses: a, b` line lists the other definitions that it depends on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL definitions in this package and any additional directories."""

    def __init__(self, extra_dirs: Iterable[Path] = ()):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def statement(self, name: str) -> str:
        """Build a self-contained SELECT over the bank tables, with dependencies included as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        ctes_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {ctes_sql}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                self._gather(dependency, ctes)
        ctes.setdefault(name, sql)
