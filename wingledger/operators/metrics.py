"""Operational load metrics: input volumes, processing outcomes and data distribution."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingledger.functions.dates import YEAR_FIRST
from wingledger.operators import envelopes
from wingledger.operators.dimension import RANK_COLUMNS, latest_records, member_order
from wingledger.operators.frames import sum_by, total, union
from wingledger.operators.ranking import best_per_key
from wingledger.operators.staging import is_valid, member_rules, valid_members
from wingledger.policy import Policy
from wingledger.schemas import MANDATORY_COLUMNS


def member_batches(staged_df: DataFrame, policy: Policy) -> DataFrame:
    """Count each member batch's rows, duplicate IDs and deduplicated members by country in one pass."""
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in MANDATORY_COLUMNS))
    flagged_df = staged_df.select(
        "batch_id",
        "member_id",
        *RANK_COLUMNS,
        is_valid(policy).alias("valid"),
        is_incomplete.alias("incomplete"),
    )
    members_df = best_per_key(
        flagged_df,
        ["batch_id", "member_id"],
        ["valid", *member_order()],
        rows=F.count("*"),
        valid_rows=F.count_if("valid"),
        incomplete_rows=F.count_if("incomplete"),
    )
    has_valid_record = F.col("valid")
    country = F.col("country")
    return members_df.groupBy("batch_id").agg(
        F.sum("rows").alias("input_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.sum(F.col("rows") - F.col("valid_rows")).alias("rejected_rows"),
        F.sum("incomplete_rows").alias("null_mandatory_rows"),
        F.count_if(F.col("member_id").isNotNull() & (F.col("rows") > 1)).alias(
            "duplicate_member_ids"
        ),
        F.count_if(has_valid_record).alias("target_rows"),
        *(
            F.count_if(has_valid_record & (country == code)).alias(
                f"{code.lower()}_members"
            )
            for code in policy.countries
        ),
        F.count_if(
            has_valid_record & (country.isNull() | ~country.isin(*policy.countries))
        ).alias("other_members"),
    )


def redemption_batches(
    feed_df: DataFrame, members_df: DataFrame, fact_df: DataFrame | None = None
) -> DataFrame:
    """Count envelopes, loaded and dropped transactions, duplicates and orphans per redemption batch.

    Pass the feed's fact rows as ``fact_df`` to avoid flattening it again.
    """
    txn_count = F.coalesce(F.array_size("redemptions"), F.lit(0))
    input_counts_df = feed_df.groupBy("batch_id").agg(
        F.count("*").alias("envelopes"),
        F.count_if(txn_count == 0).alias("empty_envelopes"),
        F.sum(txn_count).alias("input_txns"),
    )
    fact_df = envelopes.fact_rows(feed_df) if fact_df is None else fact_df
    per_txn_df = fact_df.groupBy("batch_id", "txn_id").count()
    duplicate_counts_df = per_txn_df.groupBy("batch_id").agg(
        F.count_if(F.col("count") > 1).alias("duplicate_txn_ids")
    )
    counts_df = sum_by(
        [input_counts_df, duplicate_counts_df, fact_totals(fact_df, members_df)],
        "batch_id",
    )
    return counts_df.select(
        "batch_id",
        "envelopes",
        "empty_envelopes",
        "input_txns",
        "fact_rows",
        (F.col("input_txns") - F.col("fact_rows")).alias("dropped_txns"),
        "duplicate_txn_ids",
        "orphan_rows",
        "total_miles",
    )


def fact_totals(
    reports_df: DataFrame, members_df: DataFrame, member_filter: Column | None = None
) -> DataFrame:
    """Total the rows, orphans and miles per batch. ``member_filter`` restricts which members match a batch."""
    per_member_df = reports_df.groupBy("batch_id", "member_id").agg(
        F.count("*").alias("rows"), F.sum("miles_redeemed").alias("miles")
    )
    filter_columns = [] if member_filter is None else ["first_batch_id"]
    joined_df = per_member_df.join(
        members_df.select("member_id", *filter_columns, F.lit(True).alias("found")),
        "member_id",
        "left",
    )
    is_matched = (
        F.col("found").isNotNull()
        if member_filter is None
        else F.col("found").isNotNull() & member_filter
    )
    return joined_df.groupBy("batch_id").agg(
        F.sum("rows").alias("fact_rows"),
        total(F.when(~is_matched, F.col("rows"))).alias("orphan_rows"),
        total("miles").alias("total_miles"),
    )


def ledger_entries(
    batches_df: DataFrame,
    staged_df: DataFrame,
    members_df: DataFrame,
    reports_df: DataFrame,
) -> DataFrame:
    """Compute load metrics for the batches in ``batches_df`` as if they had been loaded sequentially.

    The dimension stores each member's first batch, so the metrics are unaffected by how batches were
    grouped into runs or by partially completed runs.
    """
    is_rejected = F.col("rejection_reason").isNotNull()
    staged_counts_df = staged_df.groupBy("batch_id").agg(
        F.count("*").alias("parsed_rows"),
        F.count_if(~is_rejected).alias("valid_rows"),
        F.count_if(is_rejected).alias("rejected_rows"),
    )
    new_member_counts_df = members_df.groupBy(
        F.col("first_batch_id").alias("batch_id")
    ).agg(F.count("*").alias("dimension_rows"))
    first_batch_id = F.col("first_batch_id")
    fact_counts_df = fact_totals(
        reports_df,
        members_df,
        first_batch_id.isNull() | (first_batch_id <= F.col("batch_id")),
    ).drop("total_miles")
    daily_df = sum_by(
        [
            batches_df.withColumn("asked", F.lit(1)),
            staged_counts_df,
            new_member_counts_df,
            fact_counts_df,
        ],
        "batch_id",
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = F.sum("dimension_rows").over(
        Window.orderBy(F.col("batch_id").asc_nulls_first())
    )
    return (
        daily_df.withColumn("dimension_rows", running_total)
        .filter(F.col("asked") > 0)
        .drop("asked")
    )


def target_movements(
    before_df: DataFrame,
    after_df: DataFrame,
    staged_df: DataFrame,
    batch_id: str,
    countries: Sequence[str],
) -> DataFrame:
    """Count a batch's input rows and the changes its merge made to the target for each of ``countries``."""
    country = F.col("country")
    previous_countries = F.col("homes")
    previous_df = before_df.groupBy("member_id").agg(
        F.collect_list("country").alias("homes")
    )
    current_df = after_df.groupBy("member_id").agg(
        F.collect_list(F.struct("country", "batch_id")).alias("rows")
    )
    members_df = current_df.join(previous_df, "member_id", "left")
    member_countries = F.array_union(
        F.coalesce(previous_countries, F.array()), "rows.country"
    )
    member_countries_df = members_df.select(
        "homes", "rows", F.explode(member_countries).alias("country")
    )
    was_in_country = F.array_contains(previous_countries, country)
    is_in_country = F.array_contains("rows.country", country)
    is_from_batch = F.exists(
        "rows",
        lambda row: (row["country"] == country) & row["batch_id"].eqNullSafe(batch_id),
    )
    change_counts_df = member_countries_df.groupBy("country").agg(
        F.count_if(is_in_country).alias("members"),
        F.count_if(previous_countries.isNull()).alias("inserted"),
        F.count_if(~was_in_country).alias("moved_in"),
        F.count_if(was_in_country & is_from_batch).alias("updated"),
        F.count_if(was_in_country & is_in_country & ~is_from_batch).alias("kept"),
        F.count_if(~is_in_country).alias("moved_out"),
    )
    input_counts_df = staged_df.groupBy("country").agg(
        F.count("*").alias("input_rows"),
        F.count("rejection_reason").alias("rejected_rows"),
    )
    countries_df = before_df.sparkSession.tvf.explode(F.lit(list(countries))).toDF(
        "country"
    )
    return sum_by([countries_df, input_counts_df, change_counts_df], "country").select(
        F.lit(batch_id).alias("batch_id"), "*"
    )


def reconcile_files(staged_df: DataFrame, policy: Policy) -> DataFrame:
    """Count the rejected, superseded and current rows of each source file."""
    file_keys = ["country", "batch_id", "source_file"]
    is_valid_row = is_valid(policy)
    validation_counts_df = staged_df.groupBy(file_keys).agg(
        F.count("*").alias("input_rows"),
        F.count_if(~is_valid_row).alias("rejected_rows"),
        F.count_if(is_valid_row).alias("valid_rows"),
    )
    valid_df = valid_members(staged_df, policy).select(
        "member_id", *RANK_COLUMNS, "batch_id", "source_file"
    )
    latest_df = latest_records(valid_df)
    counts_df = sum_by(
        [
            validation_counts_df,
            latest_df.groupBy(file_keys).agg(F.count("*").alias("current_rows")),
        ],
        *file_keys,
    )
    superseded_count = F.col("valid_rows") - F.col("current_rows")
    return counts_df.select(
        *file_keys,
        "input_rows",
        "rejected_rows",
        superseded_count.alias("superseded_rows"),
        "current_rows",
    )


def rule_failures(members_df: DataFrame, policy: Policy) -> DataFrame:
    """Count failing rows per batch and validation rule. Supports streaming, with one state row per batch."""
    failure_counts = {
        name: F.count_if(is_violated)
        for name, is_violated in member_rules(policy).items()
    }
    counts_df = members_df.groupBy("batch_id").agg(
        F.count("*").alias("input_rows"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    per_rule_df = counts_df.unpivot(
        ["batch_id", "input_rows"], list(failure_counts), "rule_name", "failed_rows"
    )
    failure_rate = F.col("failed_rows") / F.col("input_rows")
    return per_rule_df.select(
        "batch_id",
        "rule_name",
        "input_rows",
        "failed_rows",
        failure_rate.alias("failed_share"),
    )


def most_frequent_keys(
    tables: Mapping[str, DataFrame], key: str, top_n: int
) -> DataFrame:
    """Return each table's ``top_n`` most frequent values of ``key``, with their share of its rows."""
    frequency_order = [
        F.col("row_count").desc_nulls_last(),
        F.col(key).asc_nulls_first(),
    ]

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        top_keys_df = (
            df.groupBy(key)
            .agg(F.count("*").alias("row_count"))
            .orderBy(frequency_order)
            .limit(top_n)
        )
        return union([top_keys_df, df.agg(F.count("*").alias("all_rows"))]).withColumn(
            "source_table", F.lit(name)
        )

    table_window = Window.partitionBy("source_table")
    ranked_df = union(profile_table(name, df) for name, df in tables.items()).select(
        "source_table",
        F.row_number()
        .over(table_window.orderBy(*frequency_order))
        .cast("long")
        .alias("skew_rank"),
        key,
        "row_count",
        (F.col("row_count") / F.max("all_rows").over(table_window)).alias("row_share"),
    )
    return ranked_df.filter(F.col("row_count").isNotNull())


def delivery_timeliness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, resent and late files per feed and batch. Late files first arrived after the batch date.

    ``max_delay_days`` is how long the batch took to arrive in full, including corrections. It indicates
    how long to wait before treating a day's metrics as final.
    """
    arrivals_df = union(
        df.select(
            F.lit(name).alias("source_table"), "batch_id", "source_file", "ingestion_ts"
        )
        for name, df in feeds.items()
    )
    files_df = arrivals_df.groupBy("source_table", "batch_id", "source_file").agg(
        F.count("*").alias("rows"),
        F.min("ingestion_ts").alias("first"),
        F.max("ingestion_ts").alias("last"),
    )
    batch_date = YEAR_FIRST.read("batch_id")
    return files_df.groupBy("source_table", "batch_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("files"),
        F.count_if(F.col("last") > F.col("first")).alias("resent_files"),
        F.count_if(F.datediff("first", batch_date) > 0).alias("late_files"),
        F.max(F.datediff("last", batch_date)).cast("long").alias("max_delay_days"),
    )


def feed_lateness(fact_df: DataFrame) -> DataFrame:
    """Compute each partner's exact median, 95th percentile and maximum reporting lag in days.

    Percentiles come from a histogram with one row per day of lag, which avoids sorting a partner's fact rows.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    histogram_df = fact_df.groupBy(
        "partner", F.datediff("feed_date", "txn_date").cast("long").alias("lag")
    ).agg(F.count("*").alias("rows"))
    valid_lag_count = F.sum(F.when(lag >= 0, row_count))
    partner_window = Window.partitionBy("partner")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": valid_lag_count.over(partner_window.orderBy("lag")),
            "late": valid_lag_count.over(partner_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("late") * percent, lag))

    return cumulative_df.groupBy("partner").agg(
        F.sum(row_count).alias("row_count"),
        total(F.when(lag.isNull(), row_count)).alias("undated_rows"),
        total(F.when(lag < 0, row_count)).alias("early_rows"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(95).alias("p95_lag_days"),
        lag_percentile(100).alias("max_lag_days"),
    )
