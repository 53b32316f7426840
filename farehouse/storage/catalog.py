"""DDL helpers that map Spark catalog names to storage locations. None of them modifies files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

# Partition column values as strings. An unpartitioned table has the single partition ().
Partition = tuple[str | None, ...]


def to_sql_literal(value: str | None) -> str:
    """Format the value as an escaped SQL literal."""
    if value is None:
        return "NULL"
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {to_sql_literal(location)}"
    )


def create_external_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    format: str,
    options: Mapping[str, str],
    partition_by: Sequence[str],
    location: str,
    properties: Mapping[str, str],
) -> None:
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {format}"
        + (f" OPTIONS ({_format_sql_pairs(options)})" if options else "")
        + (f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "")
        + f" LOCATION {to_sql_literal(location)} TBLPROPERTIES ({_format_sql_pairs(properties)})"
    )


def get_properties(spark: SparkSession, name: str) -> dict[str, str] | None:
    """Return a table's properties, or None if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_sql_pairs(properties)})")


def list_partitions(spark: SparkSession, name: str) -> list[str]:
    """List a table's partitions as Hive-style `column=value` paths."""
    return [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def update_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    added: Mapping[Partition, str],
    moved: Mapping[Partition, str],
    dropped: Sequence[Partition],
) -> None:
    def format_spec(partition: Partition) -> str:
        values = (
            f"{column} = {to_sql_literal(value)}"
            for column, value in zip(columns, partition)
        )
        return f"PARTITION ({', '.join(values)})"

    if added:
        clauses = (
            f"{format_spec(part)} LOCATION {to_sql_literal(location)}"
            for part, location in added.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    for partition, location in moved.items():
        spark.sql(
            f"ALTER TABLE {name} {format_spec(partition)} SET LOCATION {to_sql_literal(location)}"
        )
    if dropped:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(format_spec, dropped))}"
        )


def _format_sql_pairs(pairs: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in pairs.items()
    )
