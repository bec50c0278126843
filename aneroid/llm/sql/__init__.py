"""Reference DuckDB SQL queries. The tests compare each query's result with that of the plan of the same name."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the reference SQL for the named plan. The query reads from a view named `documents`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
