"""Publish each country's members and transactions as plain Parquet for teams that do not use this library."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wingledger.operators import transactions as redemptions
from wingledger.plans.parallel import run_concurrently
from wingledger.plans.warehouse import Warehouse
from wingledger.schemas import (
    COUNTRY_TARGETS,
    COUNTRY_TRANSACTIONS,
    TRANSACTION_FIELDS,
    conform_to_schema,
    build_schema,
)
from wingledger.sources.filesystem import Folder
from wingledger.sources.scratch import cached
from wingledger.sources.tables import generate_pending_run_name, generate_run_name


class Publication(NamedTuple):
    """A directory of ``members`` and ``transactions``, partitioned by ``target_code``, plus unmatched ``orphans``."""

    spark: SparkSession
    location: str
    transaction_schema: StructType = COUNTRY_TRANSACTIONS

    def members(self) -> DataFrame:
        """Read all members, each with their country's ``target_code``."""
        return self._read("members", COUNTRY_TARGETS)

    def transactions(self) -> DataFrame:
        """Read the transactions that match a member, each with that member's ``target_code``."""
        return self._read("transactions", self.transaction_schema)

    def orphans(self) -> DataFrame:
        """Read the transactions with no matching member."""
        return self._read("orphans", build_schema(**TRANSACTION_FIELDS))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.location}/{name}")
            .select(schema.names)
        )


def publish_countries(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    drawn_from: DataFrame | None = None,
    notes: Sequence[str] = (),
) -> Publication:
    """Publish the current member dimension and ``transactions_df`` enriched with member attributes.

    Each publication is a full snapshot in a new directory, committed with a single rename. It therefore contains no
    superseded rows, and a member who has moved appears only under the new country, with their full history.
    Transactions are clustered by member so that member IDs and names compress well.

    ``transactions_df`` is first materialized to scratch storage, unless ``drawn_from`` supplies stored rows from which
    to detect skewed member keys instead. ``notes`` lists extra transaction columns to write to the country targets.
    """
    spark = warehouse.spark
    members_df = warehouse.members.read()
    pending_run = generate_pending_run_name()
    path = f"{warehouse.root}/publications"
    target_code = F.col("target_code")

    def write_partitioned(name: str, df: DataFrame, schema: StructType) -> None:
        conform_to_schema(df.select(schema.names), schema).write.partitionBy(
            "target_code"
        ).parquet(f"{path}/{pending_run}/{name}")

    member_columns = ("target_code", "member_name", "tier_code")
    selected_df = transactions_df.select(*TRANSACTION_FIELDS, *notes)
    transaction_schema = StructType(
        [*COUNTRY_TRANSACTIONS, *(selected_df.schema[name] for name in notes)]
    )
    enriched_df = redemptions.with_member(
        selected_df,
        members_df,
        *member_columns,
        how="left",
        costly=True,
        drawn_from=drawn_from,
        gathered=True,
    )
    with cached(enriched_df):
        run_concurrently(
            spark,
            lambda: write_partitioned("members", members_df, COUNTRY_TARGETS),
            lambda: write_partitioned(
                "transactions",
                enriched_df.filter(target_code.isNotNull()),
                transaction_schema,
            ),
            lambda: enriched_df.filter(target_code.isNull())
            .select(*TRANSACTION_FIELDS)
            .write.parquet(f"{path}/{pending_run}/orphans"),
        )
    run = generate_run_name()
    Folder(spark, path).rename(pending_run, run)
    return Publication(spark, f"{path}/{run}", transaction_schema)
