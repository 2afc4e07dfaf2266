"""Warehouse table definitions, all stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wingledger import schemas
from wingledger.operators import dimension
from wingledger.sources.layouts import CENTRAL_LAYOUTS
from wingledger.sources.tables import Snapshot, Table

OPENING = "opening"

# Session config key that records which warehouse backs the country views.
_VIEWS_WAREHOUSE_KEY = "wingledger.countryViews.warehouse"


class Warehouse:
    """Catalog of tables with their schemas and partitioning. No I/O happens until a job uses a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        # Raw and staged member records, with full version history.
        self.raw_members = self._table(
            "raw_members", schemas.RAW_MEMBERS, "batch_id", "layout"
        )
        self.staged_members = self._table(
            "staged_members", schemas.STAGED_MEMBERS, "batch_id", "layout"
        )
        self.branch_members = self._table(
            "branch_members", schemas.BRANCH_MEMBERS, "batch_id"
        )
        self.portal_members = self._table(
            "portal_members", schemas.PORTAL_MEMBERS, "batch_id"
        )

        # One row per member: the dimension, the regional offices' targets, and physical country tables.
        self.members = self._snapshot("members", schemas.MEMBERS, "target_code")
        self.regional_members = self._snapshot(
            "regional_members", schemas.MEMBERS, "country"
        )
        self.country_targets = self._table(
            "country_targets", schemas.COUNTRY_TARGETS, "target_code"
        )

        # Redemptions: flattened files, the fact table with every report, and deduplicated transactions.
        self.flat_redemptions = self._table(
            "flat_redemptions", schemas.FLAT_REDEMPTIONS, "feed_date", "batch_id"
        )
        self.redemptions = self._table(
            "redemptions", schemas.REDEMPTIONS, "source", "batch_id", "feed_date"
        )
        self.transactions = self._table(
            "transactions", schemas.TRANSACTIONS, "feed_date"
        )

        # Quarantine tables and logs of completed batches.
        self.member_rejects = self._table(
            "member_rejects", schemas.MEMBER_REJECTS, "batch_id", "layout"
        )
        self.redemption_rejects = self._table(
            "redemption_rejects",
            schemas.REDEMPTION_REJECTS,
            "batch_id",
            "source",
            "judged_in",
        )
        self.unreadable = self._table(
            "unreadable", schemas.MALFORMED_RECORDS, "batch_id", "source"
        )
        self.orphans = self._table("orphans", schemas.ORPHANS, "outcome")
        self.ledger = self._table("ledger", schemas.BATCH_LEDGER, "batch_id")
        self.regional_runs = self._table(
            "regional_runs", schemas.REGIONAL_RUNS, "batch_id"
        )

        # Streaming job outputs and state persisted between micro-batches.
        self.rule_failures = self._snapshot("rule_failures", schemas.RULE_FAILURES)
        self.miles_report = self._snapshot("miles_report", schemas.MILES_REPORT)
        self.counted_members = self._table("counted_members", schemas.COUNTED_MEMBERS)
        self.arrived_members = self._table("arrived_members", schemas.MEMBER_IDS)
        self.backlog = self._table("backlog", schemas.REDEMPTIONS)
        self.regional_changes = self._table("regional_changes", schemas.MEMBERS)
        self.transaction_changes = self._table(
            "transaction_changes", schemas.REDEMPTION_FACT
        )

    def _table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def _snapshot(self, name: str, schema: StructType, *partition_by: str) -> Snapshot:
        return Snapshot(self.spark, f"{self.root}/{name}", schema, partition_by)

    def table_for(self, name: str, df: DataFrame, *partition_by: str) -> Table:
        """Define a table for a derived result, such as a report, using a nullable copy of ``df``'s schema."""
        return self._table(name, df.schema.toNullable(), *partition_by)

    def open(self, name: str) -> Table:
        """Open an existing table in this warehouse."""
        return Table.open(self.spark, f"{self.root}/{name}")

    def create(self) -> None:
        """Create empty raw, staging, dimension, fact and reject tables if they do not exist."""
        layers = (self.raw_members, self.staged_members, self.members, self.redemptions)
        for table in (*layers, self.member_rejects, self.redemption_rejects):
            table.create()

    def create_views(self) -> None:
        """Register a temp view over each table's current contents, along with the country views."""
        for name, table in vars(self).items():
            if isinstance(table, Table):
                table.read().createOrReplaceTempView(name)
        self.create_country_views()

    def create_country_views(self) -> None:
        """Register the country temp views. They are refreshed whenever this session updates the dimension."""
        dimension.create_country_views(self.members.read())
        self.spark.conf.set(_VIEWS_WAREHOUSE_KEY, self.root)

    def central_history(self) -> DataFrame:
        """Read the staged rows that feed the member dimension, excluding those from regional offices."""
        return self.staged_members.read(
            layout=[layout.name for layout in CENTRAL_LAYOUTS]
        )

    def store_members(self, members_df: DataFrame) -> None:
        """Overwrite the member dimension with ``members_df``."""
        self.members.replace(members_df)
        if self.spark.conf.get(_VIEWS_WAREHOUSE_KEY, None) == self.root:
            self.create_country_views()

    def adopt_members(self, external_df: DataFrame) -> None:
        """Bootstrap the member dimension from an external dimension table."""
        self.store_members(dimension.adopt(external_df))

    def adopt_redemptions(self, external_df: DataFrame) -> None:
        """Bootstrap the redemption fact table from an external fact table."""
        opening_df = external_df.withColumns(
            {"source": F.lit(OPENING), "batch_id": F.lit(OPENING)}
        )
        self.redemptions.replace(rebalance_by_feed_date(opening_df), source=[OPENING])


def rebalance_by_feed_date(df: DataFrame) -> DataFrame:
    """Rebalance by feed date before a write to avoid small files. Oversized partitions are split."""
    return df.hint("rebalance", "feed_date")
