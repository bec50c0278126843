"""Reference DuckDB queries that define the expected output of the plans of the same name. Tests compare the two.

The queries favour readability over performance. A first line of `-- uses: a, b` declares dependencies on the shared
CTEs `shared/a.sql` and `shared/b.sql`, which may have dependencies of their own. A dotted name, like `reports.landed`,
selects one variant of the CTE named before the dot.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def list_plan_names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(plan_name: str) -> str:
    """Load a plan's complete SQL statement, which reads from views named after the input tables."""
    return with_shared_ctes(_read(f"{plan_name}.sql"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, in dependency order."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        if sql.startswith(_USES_PREFIX):
            for cte_name in (
                sql.partition("\n")[0]
                .removeprefix(_USES_PREFIX)
                .replace(",", " ")
                .split()
            ):
                if cte_name not in ctes:
                    ctes[cte_name] = resolve_dependencies(
                        _read(f"shared/{cte_name}.sql")
                    )
        return sql

    resolve_dependencies(query)
    definitions = ",\n".join(
        f"{cte_name.partition('.')[0]} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
