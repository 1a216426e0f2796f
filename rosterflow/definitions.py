"""Reference definitions of the jobs in plain DuckDB SQL.

The `.sql` files next to the jobs are written for clarity, not speed. They document each job's output, can validate
a job on a small extract, and provide the expected results for the tests. A file can declare dependencies on other
files with a `-- uses: a, b` line and then query them as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

LIBRARY_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """SQL files loaded recursively from the given folders, keyed by file stem."""

    def __init__(self, *folders: Path):
        self._texts = {
            file.stem: file.read_text("utf-8")
            for folder in folders
            for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a self-contained query over the raw tables, including its dependencies as CTEs."""
        deps, pending = {}, [name]
        while pending:
            node = pending.pop()
            deps[node] = [
                dep
                for line in _USES_PATTERN.findall(self._texts[node])
                for dep in line.split(", ")
            ]
            pending += [dep for dep in deps[node] if dep not in deps]
        ctes = (
            f"{node} AS MATERIALIZED (\n{self._texts[node]})"
            for node in TopologicalSorter(deps).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
