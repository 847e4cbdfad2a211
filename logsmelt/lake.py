"""Access to the directories, tables and catalog views of one environment."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from logsmelt import schemas
from logsmelt.config import LakeConfig
from logsmelt.sources.location import Location
from logsmelt.sources.names import publish_view, quoted
from logsmelt.sources.table import Table


class Lake:
    """A stateless handle to one environment. All job state is persisted in storage.

    Any write to one of the four main tables, from any job, also refreshes its catalog view. Bronze is partitioned by
    ingest date. `environment` overrides the configured environment.
    """

    def __init__(
        self, spark: SparkSession, config: LakeConfig, environment: str | None = None
    ):
        self.spark = spark
        self.config = config
        self.environment = environment or config.environment
        self.folder = Location(spark, config.root) / self.environment
        is_absolute = (
            config.landing_folder.startswith("/") or ":/" in config.landing_folder
        )
        self.landing = (
            Location(spark, config.landing_folder)
            if is_absolute
            else self.folder / config.landing_folder
        )
        self.bronze = self.table(
            config.bronze_table,
            schemas.BRONZE,
            "ingest_date",
            "CAST(ingested_at AS date)",
        )
        self.silver = self.table(
            config.silver_table, config.payload_format.silver_schema
        )
        self.quarantine = self.table(config.quarantine_table, schemas.QUARANTINE)
        self.gold = self.table(config.gold_table, schemas.GOLD)
        for name, table in self.tables.items() if config.catalog_schema else ():
            table.on_change = partial(
                publish_view, schema=self.schema_of(name), home=self.folder / "catalog"
            )

    @property
    def tables(self) -> dict[str, Table]:
        """The four main tables, keyed by name."""
        return dict(
            zip(
                self.config.table_names,
                (self.bronze, self.silver, self.quarantine, self.gold),
            )
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        partition_expr: str | None = None,
    ) -> Table:
        """Return a table in this environment by its `namespace.table` name."""
        return Table(
            self.spark,
            self.folder / name.replace(".", "/"),
            schema,
            partition_by,
            partition_expr,
        )

    def serving_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return an additional table in the gold namespace."""
        return self.table(
            f"{self.config.gold_table.partition('.')[0]}.{name}", schema, partition_by
        )

    def schema_of(self, name: str) -> str:
        """Return the catalog schema for a main table's namespace, such as `prod_gold`."""
        return self.config.catalog_schema.format(
            environment=self.environment, namespace=name.partition(".")[0]
        )

    def catalog_name(self, name: str) -> str:
        """Return a main table's qualified name for use with `spark.table` and SQL."""
        return quoted(self.schema_of(name), name.partition(".")[2])

    def checkpoint(self, stream_name: str) -> Location:
        """Return a stream's checkpoint location, which is next to its tables so that they are relocated together."""
        return self.folder / "checkpoints" / stream_name

    def set_up(self) -> None:
        """Create the namespaces and the landing directory if they don't exist. Existing data is left unchanged.

        Also refresh the four catalog views, which recovers from a crash between a write and its catalog update.
        """
        for name, table in self.tables.items():
            (self.folder / name.partition(".")[0]).make_folder()
            table.on_change(table)
        self.landing.make_folder()

    def register_views(self, *extra_tables: Table) -> None:
        """Register the current versions of the main tables and `extra_tables` as temp views with unqualified names."""
        for table in (*self.tables.values(), *extra_tables):
            table.read().createOrReplaceTempView(table.folder.name)
