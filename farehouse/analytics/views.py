"""Define a Spark SQL query once and use it as both a catalog view and a DataFrame function.

Catalogs store views as SQL text, and a DataFrame cannot be converted to SQL.
"""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import DataFrame


class View:
    """Decorator for a function that builds a query from table names, which it exposes as `sql`.

    Calling the view with DataFrames in place of table names returns the query result over them.
    """

    def __init__(self, build_sql: Callable[..., str]):
        update_wrapper(self, build_sql)
        self.sql = build_sql

    def __call__(self, *args, **kwargs) -> DataFrame:
        input_dfs = {
            f"input{i}": arg for i, arg in enumerate(args) if isinstance(arg, DataFrame)
        }
        sql_args = [
            f"{{input{i}}}" if f"input{i}" in input_dfs else arg
            for i, arg in enumerate(args)
        ]
        return args[0].sparkSession.sql(self.sql(*sql_args, **kwargs), **input_dfs)
