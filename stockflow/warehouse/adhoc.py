"""Run ad hoc SQL queries against the warehouse."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from stockflow.errors import MissingInputError
from stockflow.schema import quoted
from stockflow.warehouse.live import list_live_tables
from stockflow.warehouse.store import Tables


def run_sql(
    tables: Tables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a Spark SQL query that can reference any warehouse table by name, including live tables.

    ``parameters`` are bound to ``:name`` markers. The tables are exposed as CTEs for this statement
    only, so session views are unaffected and anything other than a query is a syntax error.
    """
    dfs_by_name = {name: tables.read(name) for name in tables.names()}
    dfs_by_name |= {
        table.name: table.current(tables) for table in list_live_tables(tables)
    }
    if not dfs_by_name:
        raise MissingInputError("the warehouse has no tables")
    dfs_by_alias = {f"t{index}": df for index, df in enumerate(dfs_by_name.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (TABLE {{{alias}}})"
        for name, alias in zip(dfs_by_name, dfs_by_alias)
    )
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return tables.spark.sql(
        f"WITH {ctes} (\n{query}\n)", dict(parameters or {}), **dfs_by_alias
    )
