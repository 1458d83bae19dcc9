"""Independent DuckDB SQL reference implementations of each query over the input tables.

A statement references a dependency as ``${other}``. The tests compare every query with its reference statement.
The statements assume each analysed column has a non-null value; the queries also report all-null columns.
"""

from importlib.resources import files
from string import Template


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build the named SQL statement with its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        template = Template(
            files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        )
        for dependency in template.get_identifiers():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = template.safe_substitute(
            {dependency: dependency for dependency in ctes}
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
