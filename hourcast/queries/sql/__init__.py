"""Reference DuckDB SQL for the queries, using one row per hour and not optimised for scale.

Each file is a single ``SELECT`` over the input tables. Its ``-- uses:`` line lists the files it
depends on. If a query's result is only partly specified, a file with a different name covers the
deterministic part.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> set[str]:
    """Return the names of the available reference queries."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = {name}
    while pending:
        cte_name = pending.pop()
        sql_by_name[cte_name] = files(__name__).joinpath(f"{cte_name}.sql").read_text()
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[cte_name], re.MULTILINE)
        dependencies[cte_name] = uses_match.group(1).split(", ") if uses_match else []
        pending.update(dependencies[cte_name] - dependencies.keys())
    ordered_names = TopologicalSorter(dict(sorted(dependencies.items()))).static_order()
    ctes = (f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in ordered_names)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
