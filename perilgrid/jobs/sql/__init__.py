"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries use naive approaches, such as all-pairs comparison or row-by-row recursion, and share
no code with the jobs. Tests compare the two results. A query declares its dependencies in a
``-- uses:`` line.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def statement(name: str) -> str:
    """Return a job's self-contained SQL, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                    collect_ctes(dependency)
        sql_by_name.setdefault(cte_name, sql)

    collect_ctes(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
