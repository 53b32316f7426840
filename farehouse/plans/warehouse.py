"""The warehouse and its raw, staging, core and analytics layers, each a catalog database."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics.catalog import build_view_definitions
from farehouse.concurrency import run_concurrently
from farehouse.entities import CARS, DIMENSIONS, DRIVERS, ENTITIES, TRIPS, USERS, Entity
from farehouse.operators.frames import create_summary_frame
from farehouse.sources.quarantine import Quarantine
from farehouse.storage import catalog
from farehouse.storage.filesystem import Location
from farehouse.storage.history import HistoryTable
from farehouse.storage.scratch import create_scratch_folder
from farehouse.storage.table import Table

LAYERS = ("raw", "staging", "core", "analytics")

_FACT_PARTITIONS = {"start_year": "start_year", "start_month": "start_month"}


class Warehouse:
    """Access to the tables under `root`. All state is stored there, so any run can resume from it.

    Their SQL names are `raw.trip`, `core.fact_trips`, `analytics.business_overview` and so on.
    Warehouses that share a catalog each need a unique `prefix` for their database names.
    `as_of` is the reference time for tenure in the views; it defaults to the start of each day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.prefix = prefix
        self.quarantine = Quarantine(self.root / "quarantine", f"{prefix}quarantine")
        core_names = [
            self.core(entity).name for entity in (TRIPS, USERS, DRIVERS, CARS)
        ]
        self._view_definitions = build_view_definitions(*core_names, as_of)

    def create_layers(self) -> None:
        for layer in LAYERS:
            (self.root / layer).make_folder()
            catalog.create_database(
                self.spark, self.prefix + layer, f"{self.root / layer}/_db"
            )

    def raw(self, entity: Entity) -> HistoryTable:
        """Return the append-only table of all accepted records, unique by id and `updated_at`."""
        location_and_name = self._place("raw", entity.raw_table)
        return HistoryTable(
            *location_and_name,
            entity.period(),
            tuple(entity.raw_key),
            id_column=entity.raw_id,
        )

    def staging(self, entity: Entity) -> Table:
        """Return the table of effective-dated versions or relevant trip events, partitioned like raw."""
        return self._model("staging", entity.staging_table, entity, entity.period())

    def core(self, entity: Entity) -> Table:
        """Return a dimension, or the trip fact table, which is partitioned by local start month."""
        partition_by = _FACT_PARTITIONS if entity == TRIPS else entity.period()
        return self._model("core", entity.core_table, entity, partition_by)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all tables keyed by layer and name, including those not yet written."""
        return (
            {("raw", entity.raw_table): self.raw(entity) for entity in ENTITIES}
            | {
                ("staging", entity.staging_table): self.staging(entity)
                for entity in ENTITIES
            }
            | {("core", entity.core_table): self.core(entity) for entity in ENTITIES}
        )

    def dimensions(self) -> dict[Entity, DataFrame]:
        """Read the user, driver and car dimensions."""
        return {entity: self.core(entity).read() for entity in DIMENSIONS}

    def publish_views(self) -> None:
        """Create the catalog views. They reference core tables by name, so they never go stale."""
        self.create_layers()
        for entity in ENTITIES:
            self.core(entity).read()
        for name, query in self._view_definitions.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._view_name(name)} AS {query}")

    def view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self._view_name(name))

    def attach(self) -> None:
        """Register any stored tables and views missing from the catalog, without reading rows."""
        existing_names = {
            table.name for table in self.tables().values() if table.exists()
        }
        for table in self.quarantine.tables():
            table.exists()
        view_names = map(self._view_name, self._view_definitions)
        has_star_schema = all(
            self.core(entity).name in existing_names for entity in ENTITIES
        )
        if has_star_schema and not all(map(self.spark.catalog.tableExists, view_names)):
            self.publish_views()

    def claim_names(self) -> None:
        """Take over the catalog entries of another warehouse with this prefix, e.g. an old copy."""
        for table in (*self.tables().values(), *self.quarantine.tables()):
            table.claim_name()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the tables and views."""
        self.attach()
        return self.spark.sql(statement)

    def inventory(self) -> DataFrame:
        """Return the row count of every table and view."""
        self.attach()
        table_ids = [
            *self.tables(),
            *(("analytics", name) for name in self._view_definitions),
        ]
        table_names = [f"{self.prefix}{layer}.{name}" for layer, name in table_ids]
        counts = run_concurrently(
            self.spark, [self.spark.table(name).count for name in table_names]
        )
        return create_summary_frame(
            self.spark,
            [(*table_id, count) for table_id, count in zip(table_ids, counts)],
            "layer string, name string, row_count bigint",
        )

    def _model(
        self, layer: str, name: str, entity: Entity, partition_by: Mapping
    ) -> Table:
        return Table(*self._place(layer, name), partition_by, tuple(entity.model_key))

    def _place(self, layer: str, name: str) -> tuple[Location, str]:
        return self.root / layer / name, f"{self.prefix}{layer}.{name}"

    def _view_name(self, name: str) -> str:
        return f"{self.prefix}analytics.{name}"


def create_scratch_warehouse(
    spark: SparkSession, as_of: datetime | None = None
) -> Warehouse:
    """Create an empty, uniquely prefixed dry-run warehouse that lasts until the application ends."""
    folder = create_scratch_folder(spark)
    return Warehouse(spark, str(folder), as_of, prefix=f"{folder.identifier()}_")
