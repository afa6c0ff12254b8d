"""Reference implementations of the queries in DuckDB SQL.

The statements in ``sql/`` share no code with the Spark queries, so they serve as an independent
check. Each file contains one SELECT and can reference another file's result by that file's name.
``${name}`` inlines a file's text, for fragments that are reused with different inputs.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_FRAGMENT_PATTERN = re.compile(r"\$\{(\w+)\}")


class SqlStatements:
    """SQL statements loaded from the bundled ``sql/`` folder and any additional folders."""

    def __init__(self, *folders: Path) -> None:
        files = (
            file
            for folder in (Path(__file__).parent / "sql", *folders)
            for file in folder.glob("*.sql")
        )
        templates = {file.stem: file.read_text(encoding="utf-8") for file in files}
        self._texts = {
            name: _FRAGMENT_PATTERN.sub(lambda match: templates[match[1]], template)
            for name, template in templates.items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def compose(self, name: str) -> str:
        """Build a self-contained query over the input tables, with its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = sorted(
                self._texts.keys() & _RELATION_PATTERN.findall(self._texts[current])
            )
            pending.extend(
                dep for dep in dependencies[current] if dep not in dependencies
            )
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
