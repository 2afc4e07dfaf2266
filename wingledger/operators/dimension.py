"""Deduplication, upserts and country routing for the current member dimension."""

import string
from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.text import is_country_code
from wingledger.operators.frames import union
from wingledger.operators.ranking import best_per_key
from wingledger.operators.staging import is_valid, with_age_and_staleness
from wingledger.policy import Policy
from wingledger.schemas import COUNTRY_TARGETS, DERIVED_FIELDS, MEMBERS, PROFILE_FIELDS

UNROUTED = "UNROUTED"

# Views queried by the country teams, mapped to their country codes.
COUNTRY_VIEWS = {"table_india": "IND", "table_usa": "USA", "table_aus": "AUS"}
_VIEW_REGISTRATION_LOCK = Lock()

RANK_COLUMNS = (
    "enrollment_date",
    "flight_date",
    "ingestion_ts",
    "record_id",
    "country",
)
_ATTRIBUTES = [
    name for name in (*PROFILE_FIELDS, "individual_or_corporate") if name != "member_id"
]
_RECORD_COLUMNS = [
    "member_id",
    *_ATTRIBUTES,
    *DERIVED_FIELDS,
    "record_id",
    "batch_id",
    "ingestion_ts",
]


def member_order() -> list[Column | str]:
    """Return the sort keys for ranking a member's records in descending order.

    Business dates take precedence over ingestion time, so an outdated, late-arriving record ranks lower.
    Offices assign record IDs independently, so ties between them go to the alphabetically first country.
    """
    country_tiebreaker = F.translate(
        "country", string.ascii_uppercase, string.ascii_uppercase[::-1]
    )
    return [*RANK_COLUMNS[:-1], country_tiebreaker]


def latest_records(
    members: DataFrame, keys: Sequence[str] = ("member_id",), **aggregates: Column
) -> DataFrame:
    """Return each member's latest record. Validate first, or a newer invalid record will mask an older valid one."""
    return best_per_key(members, keys, member_order(), **aggregates)


def latest_records_with_outcome(
    staged: DataFrame, policy: Policy, columns: Sequence[str]
) -> DataFrame:
    """Return each member's latest record, valid or not, with its validation ``outcome``."""
    records = staged.filter(F.col("member_id").isNotNull()).select(
        *columns, is_valid(policy).alias("valid")
    )
    outcome = (
        F.when(F.col("valid"), "current")
        .when(F.col("any_valid"), "held_back")
        .otherwise("dropped")
    )
    return latest_records(records, any_valid=F.bool_or("valid")).select(
        *columns, outcome.alias("outcome")
    )


def with_target_code(members: DataFrame) -> DataFrame:
    """Add ``target_code``: the member's country, or ``UNROUTED`` if it is not a well-formed country code."""
    return members.withColumn(
        "target_code",
        F.when(is_country_code("country"), F.col("country")).otherwise(UNROUTED),
    )


def adopt(stored: DataFrame) -> DataFrame:
    """Convert an external dimension to initial snapshot rows, with ``updated_ts`` as ingestion time and no batch."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in MEMBERS
        if field.name not in stored.columns
    }
    return with_target_code(
        stored.withColumns({**missing_cols, "ingestion_ts": F.col("updated_ts")})
    ).select(MEMBERS.names)


def merge(
    stored: DataFrame | None,
    valid_df: DataFrame,
    run_ts: Column,
    overwrite: Column | bool = False,
) -> DataFrame:
    """Upsert valid staged rows into the dimension. Members are never deleted.

    Stored rows are ranked by their own business dates and ingestion time, so batches can be replayed or applied
    out of order. A stored row matching ``overwrite`` is replaced by any staged row. ``first_batch_id`` is the
    earliest batch containing the member, or null for members from the initial snapshot.

    Only members present in ``valid_df`` are ranked and deduplicated to one row. All other rows pass through
    unchanged, including duplicate IDs, and are not shuffled when the batch is small.
    """
    metadata_cols = (
        run_ts.alias("updated_ts"),
        F.col("batch_id").alias("first_batch_id"),
        F.lit(False).alias("stored"),
    )
    incoming = valid_df.select(*_RECORD_COLUMNS, *metadata_cols)
    if stored is None:
        return _merge_candidates(incoming, overwrite)
    incoming_ids = valid_df.select("member_id").distinct()
    matched = (
        stored.join(incoming_ids, "member_id", "left_semi")
        .drop("target_code")
        .withColumn("stored", F.lit(True))
    )
    return union(
        [
            _merge_candidates(union([incoming, matched]), overwrite),
            stored.join(incoming_ids, "member_id", "left_anti"),
        ]
    )


def _merge_candidates(candidates: DataFrame, overwrite: Column | bool) -> DataFrame:
    tiebreakers = [
        name
        for name in (*_ATTRIBUTES, "batch_id", "stored")
        if name not in RANK_COLUMNS[:-1]
    ]
    sort_keys = [~(F.col("stored") & overwrite), *member_order(), *tiebreakers]
    # Wrap in a struct so that min() treats null as the smallest value instead of ignoring it.
    first_batch_id = F.min(F.struct("first_batch_id"))["first_batch_id"]
    merged = best_per_key(
        candidates, ["member_id"], sort_keys, first_batch_id=first_batch_id
    )
    return with_target_code(merged).select(MEMBERS.names)


def merge_action() -> Column:
    """What the feeds have done to a member since the opening dimension."""
    return (
        F.when(F.col("batch_id").isNull(), "kept")
        .when(F.col("first_batch_id").isNull(), "updated")
        .otherwise("inserted")
    )


def find_outdated_members(members: DataFrame, policy: Policy) -> DataFrame:
    """Return members whose stored age or staleness is outdated on the as-of date, with old and new values."""
    with_old_values = members.withColumns(
        {f"old_{name}": F.col(name) for name in DERIVED_FIELDS}
    )
    has_changed = F.struct(*DERIVED_FIELDS) != F.struct(
        *(F.col(f"old_{name}").alias(name) for name in DERIVED_FIELDS)
    )
    refreshed = with_age_and_staleness(with_old_values, policy).filter(has_changed)
    return refreshed.select(
        "member_id", "old_age", "age", "old_stale_member", "stale_member"
    )


def create_country_views(
    members: DataFrame, views: Mapping[str, str] = COUNTRY_VIEWS
) -> dict[str, DataFrame]:
    """Register and return one temp view per country. On a routed dimension, each scans only its own partition."""
    filter_col = "target_code" if "target_code" in members.columns else "country"
    with _VIEW_REGISTRATION_LOCK:
        for name, code in views.items():
            members.filter(F.col(filter_col) == code).createOrReplaceTempView(name)
        return {name: members.sparkSession.table(name) for name in views}


def target_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of the routed dimension into inserts, updates and deletes.

    A move between targets produces a delete and an insert. Changes only to age, staleness or timestamps are
    ignored. Deletes carry the old values; inserts and updates carry the new ones.
    """
    join_keys = ["target_code", "member_id"]
    value_cols = [name for name in COUNTRY_TARGETS.names if name not in join_keys]
    old, new = F.col("old"), F.col("new")
    ignored_cols = (*DERIVED_FIELDS, "updated_ts")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old.dropFields(*ignored_cols) != new.dropFields(*ignored_cols), "update")
    )
    snapshots = [
        df.select(*join_keys, F.struct(*value_cols).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    ]
    changes = (
        snapshots[0]
        .join(snapshots[1], join_keys, "full")
        .withColumns({"change_type": change_type, "row": F.coalesce(new, old)})
    )
    return changes.filter(F.isnotnull("change_type")).select(
        "target_code", "change_type", "member_id", "row.*"
    )
