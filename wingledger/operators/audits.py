"""Read-only data-quality audits. Each returns its findings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.functions.dates import YEAR_FIRST
from wingledger.functions.text import (
    list_failed_rules,
    is_blank,
    is_country_code,
    is_one_of,
    whole_number,
)
from wingledger.operators.dimension import member_order
from wingledger.operators.frames import union
from wingledger.operators.ranking import rank_struct
from wingledger.operators.staging import (
    dates_sent,
    member_rules,
    member_warnings,
    typed_field,
)
from wingledger.operators.transactions import orphans
from wingledger.policy import Policy
from wingledger.schemas import MANDATORY_COLUMNS
from wingledger.sources.layouts import REGIONAL_LAYOUTS, Layout


def missing_mandatory(staged: DataFrame) -> DataFrame:
    """Return rows with a null ID, name or enrollment date."""
    return staged.filter(
        F.greatest(*(F.col(name).isNull() for name in MANDATORY_COLUMNS))
    )


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate values of ``key`` with their row counts. Nulls are grouped as one value."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def invalid_tiers(staged: DataFrame, policy: Policy) -> DataFrame:
    """Return rows with a non-null tier that the policy does not allow."""
    return staged.filter(~F.col("tier_code").isin(*policy.tiers))


def rule_violations(staged: DataFrame, rule: str, policy: Policy) -> DataFrame:
    """Return rows that violate the given member rule, regardless of any other violations."""
    return staged.filter(member_rules(policy)[rule])


def negative_miles(fact: DataFrame) -> DataFrame:
    """Return rows with negative ``miles_redeemed``."""
    return fact.filter(F.col("miles_redeemed") < 0)


def unknown_statuses(fact: DataFrame, policy: Policy) -> DataFrame:
    """Return the distinct non-null statuses that the policy does not allow."""
    return (
        fact.select("status").filter(~F.col("status").isin(*policy.statuses)).distinct()
    )


def warehouse_audits(
    staged: DataFrame,
    members: DataFrame,
    fact: DataFrame,
    policy: Policy,
    invalid: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the nine post-load warehouse audits, keyed by name, with one row per finding.

    Four audits can only match rows that fail validation. If those rows are passed as ``invalid``, the four
    avoid scanning ``staged``.
    """
    invalid = staged if invalid is None else invalid
    return {
        "missing_mandatory": missing_mandatory(invalid),
        "duplicate_members": repeated(staged, "member_id"),
        "invalid_tier": invalid_tiers(invalid, policy),
        "flight_before_enrollment": rule_violations(
            invalid, "flight_before_enrollment", policy
        ),
        "future_dob": rule_violations(invalid, "future_dob", policy),
        "duplicate_txns": repeated(fact, "txn_id"),
        "negative_miles": negative_miles(fact),
        "orphan_redemptions": orphans(fact, members),
        "unknown_statuses": unknown_statuses(fact, policy),
    }


def count_findings(audits: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per audit with its number of findings."""
    count = F.count("*").alias("findings")
    return union(
        findings.agg(F.lit(name).alias("check_name"), count)
        for name, findings in audits.items()
    )


def duplicates_in_batch(staged: DataFrame) -> DataFrame:
    """Return member IDs duplicated within a source and batch, with their record and file counts."""
    counts = (
        staged.filter(F.col("member_id").isNotNull())
        .groupBy("layout", "batch_id", "member_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )
    return counts.filter(F.col("record_count") > 1)


def invalid_countries(staged: DataFrame, policy: Policy) -> DataFrame:
    """Return rows with an invalid country, classified as ``missing``, ``malformed`` or ``unlisted``."""
    finding = (
        F.when(is_blank("country"), "missing")
        .when(is_country_code("country"), "unlisted")
        .otherwise("malformed")
    )
    flagged = staged.filter(member_warnings(policy)["invalid_country"])
    return flagged.select(
        "record_id", "batch_id", "member_id", "country", finding.alias("finding")
    )


def malformed_dates(feeds: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return one row per unparseable date. Staging sets these to null, so they look like missing values."""

    def audit_feed(layout: Layout, raw: DataFrame) -> DataFrame:
        checks = []
        for field, is_present in dates_sent(layout).items():
            bad_value = F.when(
                F.isnull(typed_field(layout, field)) & is_present,
                F.col(layout.source_of(field)),
            )
            checks.append(
                F.struct(F.lit(field).alias("field_name"), bad_value.alias("raw_value"))
            )
        return raw.select(
            F.lit(layout.name).alias("layout"),
            "record_id",
            F.inline(F.array(*checks)),
            "batch_id",
        )

    return union(audit_feed(layout, raw) for layout, raw in feeds.items()).filter(
        F.col("raw_value").isNotNull()
    )


def uncastable_values(envelopes: DataFrame) -> DataFrame:
    """Return one row per non-blank date or miles value that fails to cast and would otherwise look missing.

    ``envelopes`` holds successfully parsed JSON envelopes, whose other columns pass through. ``element_no`` is
    null for feed dates.
    """

    def check_cast(
        name: str, value: Column, parse: Callable[[Column], Column], element_no: Column
    ) -> Column:
        raw_value = F.when(~is_blank(value) & parse(value).isNull(), value)
        location_cols = element_no.cast("long").alias("element_no"), F.lit(name).alias(
            "field_name"
        )
        return F.struct(*location_cols, raw_value.alias("raw_value"))

    element = F.col("_element")
    index = F.col("_index")
    checks = F.array(
        check_cast(
            "feed_date",
            F.when(index.isNull() | (index == 0), F.col("feed_date")),
            YEAR_FIRST.read,
            F.lit(None),
        ),
        check_cast("txn_date", element["txn_date"], YEAR_FIRST.read, index + 1),
        check_cast(
            "miles_redeemed", element["miles_redeemed"], whole_number, index + 1
        ),
    )
    exploded = envelopes.select(
        "*", F.posexplode_outer("redemptions").alias("_index", "_element")
    )
    passthrough_cols = envelopes.drop("member_id", "feed_date", "redemptions").columns
    return exploded.select(*passthrough_cols, F.inline(checks)).filter(
        F.col("raw_value").isNotNull()
    )


def source_differences(
    regional: DataFrame,
    central: DataFrame,
    layouts: Sequence[Layout] = REGIONAL_LAYOUTS,
) -> DataFrame:
    """Reconcile the regional targets with the central dimension, returning missing and mismatched members.

    A member is reported as ``central_only`` only if their country has a regional office. Fields absent from an
    office's layout are not compared. For a ``differs`` finding, ``newer_side`` is the side with the later
    enrollment date, with ties broken by flight date.
    """
    fields = (
        "member_name",
        "tier_code",
        "dob",
        "enrollment_date",
        "flight_date",
        "country",
    )
    regional_row = F.col("regional")
    central_row = F.col("central")

    def differs(field: str) -> Column:
        skipped_countries = [
            layout.country
            for layout in layouts
            if field != "country" and not layout.source_of(field)
        ]
        return ~regional_row[field].eqNullSafe(central_row[field]) & ~is_one_of(
            regional_row["country"], skipped_countries
        )

    def recency(row: Column) -> Column:
        return F.struct(
            row["enrollment_date"].alias("enrolled"), row["flight_date"].alias("flown")
        )

    def nest_fields(members: DataFrame, alias: str) -> DataFrame:
        return members.select("member_id", F.struct(*fields).alias(alias))

    in_both = regional_row.isNotNull() & central_row.isNotNull()
    differing_fields = F.when(
        in_both, list_failed_rules({field: differs(field) for field in fields})
    )
    newer_side = F.when(recency(regional_row) > recency(central_row), "regional").when(
        recency(regional_row) < recency(central_row), "central"
    )
    finding = (
        F.when(central_row.isNull(), "regional_only")
        .when(
            regional_row.isNull()
            & central_row["country"].isin([layout.country for layout in layouts]),
            "central_only",
        )
        .when(F.isnotnull("differing_fields"), "differs")
    )
    joined = nest_fields(regional, "regional").join(
        nest_fields(central, "central"), "member_id", "full"
    )
    compared = joined.withColumn("differing_fields", differing_fields)
    return compared.select(
        "member_id",
        finding.alias("finding"),
        "differing_fields",
        F.when(F.isnotnull("differing_fields"), newer_side.otherwise("tie")).alias(
            "newer_side"
        ),
        regional_row["country"].alias("regional_country"),
        central_row["country"].alias("central_country"),
    ).filter(F.col("finding").isNotNull())


def id_collisions(valid_df: DataFrame) -> DataFrame:
    """Return IDs with multiple countries and names, which may indicate different people rather than a relocation."""
    variants = valid_df.groupBy(
        "member_id", F.lower("member_name").alias("name"), "dob", "country"
    ).agg(
        F.count("*").alias("records"),
        F.max(rank_struct([*member_order(), "country"])).alias("best"),
    )
    member_stats = variants.groupBy("member_id").agg(
        F.sum("records").alias("record_count"),
        F.count_distinct("name").alias("name_count"),
        F.count_distinct("dob").alias("dob_count"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.max("best")["country"].alias("current_country"),
    )
    collisions = member_stats.filter(
        (F.size("countries") > 1) & (F.col("name_count") > 1)
    )
    return collisions.withColumn("countries", F.array_join("countries", ","))


def reused_txn_ids(fact: DataFrame) -> DataFrame:
    """Return transaction IDs reported for more than one member.

    Any report that deduplicates by transaction ID drops the redemption for all but one of those members.
    """
    pair_counts = fact.groupBy("txn_id", "member_id").agg(F.count("*").alias("reports"))
    txn_counts = pair_counts.groupBy("txn_id").agg(
        F.count("*").alias("member_count"), F.sum("reports").alias("record_count")
    )
    return txn_counts.filter(F.col("member_count") > 1)
