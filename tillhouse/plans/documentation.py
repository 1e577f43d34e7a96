"""Generate warehouse documentation: a lineage graph and a data dictionary."""

import inspect

from tillhouse.plans.catalog import BRONZE_VIEWS, MODELS, Catalog
from tillhouse.plans.models import Models
from tillhouse.quality.suite import CHECKS


def lineage(catalog: Catalog = MODELS) -> str:
    """Render model lineage as a Mermaid flowchart."""
    edges = [(table, view) for view, table in BRONZE_VIEWS.items()]
    edges += [
        (source, name) for name, model in catalog.items() for source in model.inputs
    ]
    return "\n".join(
        ["flowchart LR", *(f"    {source} --> {name}" for source, name in edges)]
    )


def data_dictionary(models: Models) -> str:
    """Render the lineage and each stored model's description, columns and checks as Markdown."""
    lines = ["# Data dictionary", "", "```mermaid", lineage(models.catalog), "```"]
    for name in filter(models.is_stored, MODELS):
        model = MODELS[name]
        lines += [
            "",
            f"## {model.layer}.{name}",
            "",
            inspect.getdoc(model.build).splitlines()[0],
        ]
        lines += ["", f"Built from: {', '.join(models.catalog[name].inputs)}."]
        if table_checks := _format_checks(name, None):
            lines.append(f"Rules: {table_checks}.")
        lines += ["", "| column | type | checks |", "|---|---|---|"]
        lines += [
            f"| {column} | {data_type} | {_format_checks(name, column)} |"
            for column, data_type in models.read(name).dtypes
        ]
    return "\n".join(lines)


def _format_checks(model: str, column: str | None) -> str:
    matching_checks = (
        check
        for check in CHECKS
        if (check.model_name, check.column_name) == (model, column)
    )
    return ", ".join(check.check_type for check in matching_checks)
