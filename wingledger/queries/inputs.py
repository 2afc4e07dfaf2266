"""Parameters, inputs and output columns shared across queries."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wingledger.operators import envelopes, staging
from wingledger.operators.transactions import latest_reports
from wingledger.plans.warehouse import Warehouse
from wingledger.policy import Policy
from wingledger.schemas import DERIVED_FIELDS, PROFILE_FIELDS
from wingledger.sources.dataset import MEMBER_FEEDS, read_table
from wingledger.sources.layouts import FORMAL, REGIONAL_LAYOUTS, Layout
from wingledger.sources.scratch import create_scratch_folder

# Default policy for queries.
POLICY = Policy(as_of=date(2022, 8, 15))
# Timestamps of the initial load of the existing tables and of the run that loads the feeds into them.
OPENING_TS = datetime(2022, 8, 2)
RUN_TS = datetime(2022, 8, 16)

STAGED_COLUMNS = (
    "record_id",
    *PROFILE_FIELDS,
    *DERIVED_FIELDS,
    "batch_id",
    "ingestion_ts",
)
REGIONAL_FIELDS = (
    "member_id",
    "member_name",
    "tier_code",
    "dob",
    "enrollment_date",
    "flight_date",
    "country",
)
TARGET_COLUMNS = (*REGIONAL_FIELDS, *DERIVED_FIELDS, "batch_id")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark))


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in a data directory, with common preprocessing steps."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def member_feeds(
        self, layouts: tuple[Layout, ...] = REGIONAL_LAYOUTS
    ) -> dict[Layout, DataFrame]:
        """Read the raw member feed for each of the given layouts."""
        return {layout: self.table(MEMBER_FEEDS[layout]) for layout in layouts}

    def formal_feed(self) -> DataFrame:
        """Read the raw central member feed."""
        return self.table(MEMBER_FEEDS[FORMAL])

    def staged_formal(self, policy: Policy) -> DataFrame:
        """Read and stage the central member feed."""
        return staging.stage(self.formal_feed(), FORMAL, policy)

    def valid_formal(self, policy: Policy) -> DataFrame:
        """Return the valid rows of the central member feed."""
        return staging.valid_members(
            staging.normalize(self.formal_feed(), FORMAL), policy
        )

    def staged_regional(self, policy: Policy) -> DataFrame:
        """Stage the three regional feeds as a single DataFrame."""
        return staging.stage_feeds(self.member_feeds(), policy)

    def members(self) -> DataFrame:
        """Read the member dimension snapshot from before the first batch."""
        return self.table("member_dim")

    def fact(self) -> DataFrame:
        """Read the redemption fact table snapshot from before the first batch."""
        return self.table("redemption_fact")

    def transactions(self) -> DataFrame:
        """Return the fact table deduplicated to one row per transaction."""
        return latest_reports(self.fact())

    def redemption_feed(self) -> DataFrame:
        """Read the redemption envelopes."""
        return self.table("redemption_feed")

    def feed_reports(self) -> DataFrame:
        """Flatten the redemption envelopes into fact rows."""
        return envelopes.fact_rows(self.redemption_feed())
