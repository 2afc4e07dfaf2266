"""Streaming readers for the landing folder where feed files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wingledger.functions import csv_text
from wingledger.operators import envelopes
from wingledger.schemas import STRING, build_schema
from wingledger.sources.dataset import MEMBER_FEEDS, SCHEMAS
from wingledger.sources.files import add_ingestion_metadata_from_mtime
from wingledger.sources.layouts import REGIONAL_LAYOUTS, Layout

# Source CSV files have a header and escape quotes by doubling them. An unexpected header fails the
# read instead of silently misaligning columns. Column pruning is disabled because Spark only checks
# a line's field count when it parses every field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "columnNameOfCorruptRecord": "raw_text",
    "columnPruning": False,
}

# The rejection reason and raw text of a malformed member feed line. Both are null for well-formed records.
CORRUPT_RECORD_COLUMNS = ("refusal", "raw_text")


def drop_malformed_records(df: DataFrame) -> DataFrame:
    """Drop malformed records and the corrupt record columns from a raw or staged member feed."""
    return (
        df.filter(F.isnull("refusal")).drop(*CORRUPT_RECORD_COLUMNS)
        if "refusal" in df.columns
        else df
    )


class Inbox:
    """A landing folder with one subfolder per feed, named after the feed's table, e.g. ``member_feed_usa``.

    Files are Parquet with ingestion metadata added by a loader or, with ``as_sent``, raw CSV and JSON
    lines. ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_sent: bool = False, **options: object
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._as_sent = as_sent
        # By default Spark skips files a week older than the newest it has seen, which would drop late files.
        self._options = {"maxFileAge": "36500d", **options}

    def member_feed(self, layout: Layout) -> DataFrame:
        """Stream one layout's unparsed member records. Raw CSV feeds also include ``CORRUPT_RECORD_COLUMNS``."""
        name = MEMBER_FEEDS[layout]
        if not self._as_sent:
            return self._stamped(name)
        reader = self._reader("csv").schema(
            build_schema(**dict.fromkeys(layout.columns, STRING), raw_text=STRING)
        )
        raw_df = add_ingestion_metadata_from_mtime(
            reader.options(**_CSV_OPTIONS).load(f"{self.root}/{name}")
        )
        line_error = csv_text.get_line_error(
            csv_text.fields(F.col("raw_text")), F.lit(len(layout.columns))
        )
        rejection_reason = F.when(
            F.isnotnull("raw_text"), F.coalesce(line_error, F.lit("broken_quotes"))
        )
        return raw_df.withColumn("refusal", rejection_reason).select(
            *SCHEMAS[name].names, *CORRUPT_RECORD_COLUMNS
        )

    def member_feeds(
        self, layouts: tuple[Layout, ...] = REGIONAL_LAYOUTS
    ) -> dict[Layout, DataFrame]:
        """Return a stream of member records for each layout."""
        return {layout: self.member_feed(layout) for layout in layouts}

    def redemption_feed(self) -> DataFrame:
        """Stream redemption envelopes. Raw lines are parsed leniently so that malformed ones can be quarantined."""
        name = "redemption_feed"
        return (
            envelopes.parse_lines_lenient(self._json_lines(name))
            if self._as_sent
            else self._stamped(name)
        )

    def redemption_lines(self) -> DataFrame:
        """Stream unparsed JSON lines from partner files."""
        name = "redemption_json_lines"
        return (
            self._json_lines(name).select(SCHEMAS[name].names)
            if self._as_sent
            else self._stamped(name)
        )

    def _reader(self, file_format: str) -> DataStreamReader:
        return self.spark.readStream.format(file_format).options(**self._options)

    def _stamped(self, name: str) -> DataFrame:
        return self._reader("parquet").schema(SCHEMAS[name]).load(f"{self.root}/{name}")

    def _json_lines(self, name: str) -> DataFrame:
        return add_ingestion_metadata_from_mtime(
            self._reader("text")
            .schema(build_schema(json_text=STRING))
            .load(f"{self.root}/{name}")
        )
