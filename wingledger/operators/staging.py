"""Normalize and validate raw member records into typed staging rows.

The column expressions depend only on a layout or a policy. They are cached because building them takes
thousands of JVM calls and streaming jobs need them for every micro-batch.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import age_in_years, days_before
from wingledger.functions.json_text import to_json_with_nulls
from wingledger.functions.text import (
    list_failed_rules,
    is_blank,
    is_one_of,
    tidy,
    whole_number,
)
from wingledger.operators.frames import union, where_computed, with_computed
from wingledger.operators.skew import skew_join
from wingledger.policy import Policy
from wingledger.schemas import (
    DATE,
    PROFILE_FIELDS,
    STAGED_MEMBERS,
    INGESTION_METADATA_FIELDS,
    STRING,
    build_schema,
)
from wingledger.sources.layouts import Layout
from wingledger.sources.scratch import materialize

DATE_FIELDS = tuple(
    name for name, data_type in PROFILE_FIELDS.items() if data_type == DATE
)

_CLEANERS = {
    "member_id": tidy,
    "member_name": tidy,
    "tier_code": lambda column: F.upper(tidy(column)),
    "country": F.upper,
    "post_code": whole_number,
    "individual_or_corporate": lambda column: F.nullif(column, F.lit("")),
}


@cache
def typed_field(layout: Layout, field: str) -> Column:
    """Build a staged field from its source column, or a typed null if the layout has no such column."""
    source_col = layout.source_of(field)
    if source_col is None:
        return F.lit(layout.country if field == "country" else None).cast(
            PROFILE_FIELDS.get(field, STRING)
        )
    if field in DATE_FIELDS:
        return layout.form_of(field).read(source_col)
    return _CLEANERS.get(field, F.col)(source_col)


@cache
def dates_sent(layout: Layout) -> Mapping[str, Column]:
    """Map each of the layout's date fields to whether the source provided a value, parseable or not."""
    presence_flags = {}
    for field in filter(layout.source_of, DATE_FIELDS):
        source_col = layout.source_of(field)
        is_missing = is_blank(source_col)
        if field == "dob" and layout.absent_dob:
            is_missing = is_missing | (F.upper(source_col) == layout.absent_dob)
        presence_flags[field] = ~is_missing
    return presence_flags


@cache
def _normalized_columns(layout: Layout) -> Sequence[Column]:
    return (
        *(
            typed_field(layout, field).alias(field)
            for field in (*PROFILE_FIELDS, "individual_or_corporate")
        ),
        F.lit(layout.name).alias("layout"),
        *(
            is_present.alias(f"_{field}_sent")
            for field, is_present in dates_sent(layout).items()
        ),
    )


def normalize(raw: DataFrame, layout: Layout) -> DataFrame:
    """Rename, clean and cast a layout's columns. Other columns, such as ingestion metadata, pass through."""
    typed = raw.select(
        *(name for name in raw.columns if name not in layout.columns),
        *_normalized_columns(layout),
    )
    presence_cols = {field: f"_{field}_sent" for field in dates_sent(layout)}
    has_malformed_date = F.greatest(
        F.lit(False),
        *(F.col(flag) & F.isnull(field) for field, flag in presence_cols.items()),
    )
    return typed.withColumn("dq_unreadable_date", has_malformed_date).drop(
        *presence_cols.values()
    )


def normalize_feeds(feeds: Mapping[Layout, DataFrame]) -> DataFrame:
    """Normalize each layout's feed and union the results."""
    return union(normalize(raw, layout) for layout, raw in feeds.items())


@cache
def member_rules(policy: Policy) -> Mapping[str, Column]:
    """Return the six member validation rules in reporting order. Each is true on failure and never null."""
    return {
        "member_id_missing": F.isnull("member_id"),
        "name_missing": F.isnull("member_name"),
        "enrollment_missing": F.isnull("enrollment_date"),
        "invalid_tier": ~is_one_of("tier_code", policy.tiers),
        "flight_before_enrollment": F.coalesce(
            F.col("flight_date") < F.col("enrollment_date"), F.lit(False)
        ),
        "future_dob": F.coalesce(F.col("dob") > F.lit(policy.as_of), F.lit(False)),
    }


@cache
def member_warnings(policy: Policy) -> Mapping[str, Column]:
    """Return the warning checks, which flag a row but only reject it if the policy enforces them."""
    return {
        "invalid_country": ~is_one_of("country", policy.countries),
        "unreadable_date": F.col("dq_unreadable_date"),
    }


@cache
def rejecting_rules(policy: Policy) -> Mapping[str, Column]:
    """Return the six validation rules plus the warnings that the policy enforces."""
    enforced = {
        name: check
        for name, check in member_warnings(policy).items()
        if name in policy.enforced_warnings
    }
    return {**member_rules(policy), **enforced}


@cache
def is_valid(policy: Policy) -> Column:
    """Return a non-null predicate that is true when a normalized row passes all enforced rules."""
    return ~F.greatest(*rejecting_rules(policy).values())


@cache
def _derived_columns(policy: Policy) -> dict[str, Column]:
    is_stale = days_before(policy.as_of, "flight_date") > policy.stale_after_days
    return {"age": age_in_years(policy.as_of, "dob"), "stale_member": is_stale}


def with_age_and_staleness(members: DataFrame, policy: Policy) -> DataFrame:
    """Compute ``age`` and ``stale_member`` for the as-of date. Each is null if its source date is null."""
    return members.withColumns(_derived_columns(policy))


@cache
def _quality_columns(policy: Policy) -> dict[str, Column]:
    flags = {
        f"dq_{name}": check
        for name, check in {**member_rules(policy), **member_warnings(policy)}.items()
    }
    return {
        **_derived_columns(policy),
        **flags,
        "rejection_reason": list_failed_rules(rejecting_rules(policy)),
    }


def with_quality_checks(members: DataFrame, policy: Policy) -> DataFrame:
    """Add age, staleness, one ``dq_`` flag per check and ``rejection_reason``. No rows are dropped."""
    return members.withColumns(_quality_columns(policy))


def stage(
    raw: DataFrame, layout: Layout, policy: Policy, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one staged row per raw row, passing through the columns in ``keep``.

    Rejected rows store their source fields in ``raw_payload``, so the quarantine table can be populated from the
    staging table without rereading the feed.
    """
    members = with_quality_checks(
        normalize(raw.withColumn("_source", F.struct(*layout.columns)), layout), policy
    )
    payload = F.when(F.isnotnull("rejection_reason"), to_json_with_nulls("_source"))
    return members.withColumn("raw_payload", payload).select(
        *STAGED_MEMBERS.names, *keep
    )


def stage_feeds(feeds: Mapping[Layout, DataFrame], policy: Policy) -> DataFrame:
    """Stage each layout's feed and union the results."""
    return union(stage(raw, layout, policy) for layout, raw in feeds.items())


def valid_members(staged: DataFrame, policy: Policy) -> DataFrame:
    """Revalidate normalized or staged rows for the policy's as-of date and return those eligible to merge."""
    return with_age_and_staleness(where_computed(staged, is_valid(policy)), policy)


def rejected_members(staged: DataFrame, rejected_ts: Column) -> DataFrame:
    """Return the rows that failed validation at staging time, with their rejection reasons and raw payloads."""
    columns = (
        "record_id",
        "member_id",
        "layout",
        *INGESTION_METADATA_FIELDS,
        "rejection_reason",
        "raw_payload",
    )
    return staged.filter(F.isnotnull("rejection_reason")).select(
        *columns, rejected_ts.alias("rejected_ts")
    )


def restage(rejects: DataFrame, layout: Layout, policy: Policy) -> DataFrame:
    """Rebuild staged rows from the raw payloads of a layout's quarantined records."""
    parsed_payload = F.from_json(
        "raw_payload", build_schema(**dict.fromkeys(layout.columns, STRING))
    )
    layout_rejects = with_computed(
        rejects.filter(F.col("layout") == layout.name), "_fields", parsed_payload
    )
    return stage(
        layout_rejects.select("record_id", "_fields.*", *INGESTION_METADATA_FIELDS),
        layout,
        policy,
    )


def correct_tiers(
    staged: DataFrame, corrections: Mapping[str, str], policy: Policy
) -> DataFrame:
    """Apply tier code corrections and revalidate every row. Rows that still fail keep their raw payload."""
    tier = F.col("tier_code")
    corrected_tier = F.coalesce(
        *(F.when(tier == old, new) for old, new in corrections.items()), tier
    )
    validated = with_quality_checks(
        staged.withColumn("tier_code", corrected_tier), policy
    )
    return validated.withColumn(
        "raw_payload", F.when(F.isnotnull("rejection_reason"), F.col("raw_payload"))
    )


def split_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows from each file's first delivery and rows from later corrections."""
    delivery_keys = ["batch_id", "source_file", "ingestion_ts"]
    earliest = materialize(
        raw.groupBy("batch_id", "source_file").agg(
            F.min("ingestion_ts").alias("ingestion_ts")
        )
    )
    return skew_join(raw, earliest, delivery_keys, "left_semi"), skew_join(
        raw, earliest, delivery_keys, "left_anti"
    )
