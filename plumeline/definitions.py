"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these statements in its `sql` directory, one file per query or shared CTE. They
follow the definitions literally and are not optimized for scale, so they serve as both
documentation and an independent check of the Spark code.

A statement references other CTEs by file name. A `-- with <step> as <other>` directive defines
a query variant in which the CTE `<step>` is replaced by `<other>`.
"""

import re
import textwrap
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_REPLACEMENT = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations and trained models have none."""
    return name in _load_statements()


def build_query_sql(name: str) -> str:
    """Build the query as one statement over the input tables, with its dependencies as CTEs."""
    statements = dict(_load_statements())
    for cte, replacement in _REPLACEMENT.findall(statements[name]):
        statements[cte] = statements[replacement]

    def resolve_ctes(query: str) -> list[str]:
        dependencies = filter(has_definition, _TABLE_NAME.findall(statements[query]))
        return list(
            dict.fromkeys(
                [*(cte for table in dependencies for cte in resolve_ctes(table)), query]
            )
        )

    ctes = [
        f"{cte} AS (\n{textwrap.indent(statements[cte], '  ')})"
        for cte in resolve_ctes(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
