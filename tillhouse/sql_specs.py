"""Independent DuckDB SQL reference implementations of the queries, for tests and audits.

Each package keeps one ``SELECT`` per result in its ``sql`` directory. A statement may reference
the raw tables, and any other statement by file name. A suffix such as ``_after_deliveries``
evaluates the referenced statement over the union of the export and selected daily deliveries.
"""

import re
from functools import cache
from pathlib import Path

# Maps each suffix to a query selecting the deliveries that it adds.
_DELIVERIES = {
    "_after_deliveries": "FROM raw_payment_batches",
    "_after_rollback": "FROM raw_payment_batches WHERE delivered_on <> '2024-05-03'",
    "_after_gate": """FROM raw_payment_batches
        WHERE delivered_on IN (SELECT delivered_on FROM delivery_quality_gate WHERE accepted)""",
}


@cache
def statements() -> dict[str, str]:
    """Load the SQL of every statement, keyed by name."""
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def get_spec_sql(name: str) -> str:
    """Return the named statement as standalone SQL that needs only the raw tables as views."""
    return resolve_cte_dependencies(statements()[name])


def resolve_cte_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            base_name, separator, scenario = name.partition("_after_")
            if separator:
                deliveries_sql = resolve_cte_dependencies(
                    _DELIVERIES[separator + scenario]
                )
                union_sql = f"(FROM raw_payments UNION ALL BY NAME ({deliveries_sql}))"
                ctes[name] = get_spec_sql(base_name).replace("raw_payments", union_sql)
            elif name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = statements()[name]

    collect_dependencies(statement)
    ctes["result"] = statement
    clauses = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"
