"""DuckDB reference SQL for the queries in ``quality``."""

from wingledger.queries.inputs_sql import (
    AS_OF,
    CURRENT_REGIONAL,
    DAY_FIRST_FORMAT,
    FEED_REPORTS,
    FILE_ENVELOPES,
    IS_CODE,
    ISO_FORMAT,
    LINE_ENVELOPES,
    MEMBER_ORDER,
    MONTH_FIRST_FORMAT,
    US_SLASH_FORMAT,
    STAGED_COLUMNS,
    STAGED_FORMAL,
    STAGED_REGIONAL,
    YEAR_FIRST_FORMAT,
    day,
    is_envelope,
    trim_to_null,
    whole,
)
from wingledger.queries.members_sql import WAREHOUSE_MEMBER_LOAD
from wingledger.sources.dataset import FEEDS

_MISSING_MANDATORY = (
    "member_id IS NULL OR member_name IS NULL OR enrollment_date IS NULL"
)
_ORPHAN = "member_id NOT IN (SELECT member_id FROM member_dim)"

AUDIT_MISSING_MANDATORY = f"SELECT count(*) AS missing_mandatory FROM ({STAGED_FORMAL}) WHERE {_MISSING_MANDATORY}"

AUDIT_DUPLICATE_MEMBERS = f"""
    SELECT member_id, count(*) AS record_count FROM ({STAGED_FORMAL}) GROUP BY ALL HAVING record_count > 1"""

AUDIT_DUPLICATES_IN_BATCH = f"""
    SELECT layout, batch_id, member_id, count(*) AS record_count, count(DISTINCT source_file) AS file_count
    FROM (SELECT country AS layout, batch_id, member_id, source_file FROM ({STAGED_REGIONAL})
          UNION ALL SELECT 'FORMAL', batch_id, member_id, source_file FROM ({STAGED_FORMAL}))
    WHERE member_id IS NOT NULL GROUP BY ALL HAVING record_count > 1"""

AUDIT_INVALID_TIER = f"SELECT {STAGED_COLUMNS} FROM ({STAGED_FORMAL}) WHERE tier_code NOT IN ('PLT', 'GLD', 'SLV')"

AUDIT_FLIGHT_BEFORE_ENROLLMENT = f"SELECT {STAGED_COLUMNS} FROM ({STAGED_FORMAL}) WHERE flight_date < enrollment_date"

AUDIT_FUTURE_DOB = f"SELECT {STAGED_COLUMNS} FROM ({STAGED_FORMAL}) WHERE dob > {AS_OF}"

AUDIT_INVALID_COUNTRY = f"""
    SELECT record_id, batch_id, member_id, country,
           CASE WHEN {trim_to_null("country")} IS NULL THEN 'missing'
                WHEN {IS_CODE("country")} THEN 'unlisted' ELSE 'malformed' END AS finding
    FROM ({STAGED_FORMAL}) WHERE country IS NULL OR country NOT IN ('USA', 'AUS', 'IND')"""

_DATE_COLUMNS = [
    ("USA", "dob", "date_of_birth", ISO_FORMAT),
    ("USA", "enrollment_date", "date_of_enrollment", ISO_FORMAT),
    ("USA", "flight_date", "date_of_flight", ISO_FORMAT),
    ("AUS", "enrollment_date", "enrollment_date", MONTH_FIRST_FORMAT),
    ("AUS", "flight_date", "flight_date", MONTH_FIRST_FORMAT),
    ("IND", "dob", "dob", US_SLASH_FORMAT),
    ("IND", "enrollment_date", "enrollment_date", US_SLASH_FORMAT),
    ("IND", "flight_date", "flight_date", US_SLASH_FORMAT),
    ("FORMAL", "dob", "dob_raw", DAY_FIRST_FORMAT),
    ("FORMAL", "enrollment_date", "enrollment_date_raw", YEAR_FIRST_FORMAT),
    ("FORMAL", "flight_date", "flight_date_raw", YEAR_FIRST_FORMAT),
]
AUDIT_UNREADABLE_DATES = " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, record_id, '{field}' AS field_name, {column} AS raw_value, batch_id
        FROM member_feed_{layout.lower()}
        WHERE {trim_to_null(column)} IS NOT NULL AND {day(column, date_format)} IS NULL
          AND NOT ('{column}' = 'date_of_birth' AND upper({column}) = 'NULL')"""
    for layout, field, column, date_format in _DATE_COLUMNS
)

AUDIT_MEMBER_ID_COLLISIONS = f"""
    SELECT member_id, count(*) AS record_count, count(DISTINCT lower(member_name)) AS name_count,
           count(DISTINCT dob) AS dob_count, string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
           first(country ORDER BY {MEMBER_ORDER}) AS current_country
    FROM ({STAGED_REGIONAL}) WHERE is_valid
    GROUP BY member_id HAVING count(DISTINCT country) > 1 AND name_count > 1"""

AUDIT_DUPLICATE_TXNS = """
    SELECT txn_id, count(*) AS record_count FROM redemption_fact GROUP BY ALL HAVING record_count > 1"""

AUDIT_REUSED_TXN_IDS = """
    SELECT txn_id, count(DISTINCT member_id) AS member_count, count(*) AS record_count
    FROM redemption_fact GROUP BY ALL HAVING member_count > 1"""

AUDIT_NEGATIVE_MILES = "SELECT * FROM redemption_fact WHERE miles_redeemed < 0"

AUDIT_ORPHAN_REDEMPTIONS = f"SELECT * FROM redemption_fact WHERE {_ORPHAN}"

AUDIT_UNKNOWN_STATUSES = """
    SELECT status FROM redemption_fact WHERE status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED') GROUP BY ALL"""

WAREHOUSE_QUALITY_CHECKS = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS findings FROM ({check_sql})"
    for check_name, check_sql in {
        "missing_mandatory": f"SELECT * FROM ({STAGED_FORMAL}) WHERE {_MISSING_MANDATORY}",
        "duplicate_members": AUDIT_DUPLICATE_MEMBERS,
        "invalid_tier": AUDIT_INVALID_TIER,
        "flight_before_enrollment": AUDIT_FLIGHT_BEFORE_ENROLLMENT,
        "future_dob": AUDIT_FUTURE_DOB,
        "duplicate_txns": AUDIT_DUPLICATE_TXNS,
        "negative_miles": AUDIT_NEGATIVE_MILES,
        "orphan_redemptions": AUDIT_ORPHAN_REDEMPTIONS,
        "unknown_statuses": AUDIT_UNKNOWN_STATUSES,
    }.items()
)

MEMBER_BATCH_METRICS = f"""
    SELECT batch_id, count(*) AS input_rows, count(*) FILTER (is_valid) AS valid_rows,
           count(*) FILTER (NOT is_valid) AS rejected_rows, count(*) FILTER ({_MISSING_MANDATORY}) AS null_mandatory_rows,
           count(member_id) FILTER (place = 2) AS duplicate_member_ids, count(*) FILTER (wins) AS target_rows,
           count(*) FILTER (wins AND country = 'USA') AS usa_members,
           count(*) FILTER (wins AND country = 'AUS') AS aus_members,
           count(*) FILTER (wins AND country = 'IND') AS ind_members,
           target_rows - usa_members - aus_members - ind_members AS other_members
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY batch_id, member_id ORDER BY is_valid DESC, {MEMBER_ORDER}) AS place,
                 is_valid AND place = 1 AS wins
          FROM ({STAGED_FORMAL}))
    GROUP BY batch_id"""

REDEMPTION_BATCH_METRICS = f"""
    WITH arrived AS (
        SELECT batch_id, count(*) AS envelopes, count(*) FILTER (coalesce(len(redemptions), 0) = 0) AS empty_envelopes,
               coalesce(sum(len(redemptions)), 0)::BIGINT AS input_txns
        FROM redemption_feed GROUP BY ALL),
    loaded AS (
        SELECT batch_id, count(*) AS n, count(*) FILTER (place = 2) AS repeats, count(*) FILTER ({_ORPHAN}) AS orphans,
               sum(miles_redeemed) AS miles
        FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, txn_id) AS place FROM ({FEED_REPORTS}))
        GROUP BY batch_id)
    SELECT arrived.*, coalesce(n, 0) AS fact_rows, input_txns - fact_rows AS dropped_txns,
           coalesce(repeats, 0) AS duplicate_txn_ids, coalesce(orphans, 0) AS orphan_rows,
           coalesce(miles, 0)::BIGINT AS total_miles
    FROM arrived LEFT JOIN loaded USING (batch_id)"""

RECONCILE_MEMBER_LOAD = f"""
    SELECT country, batch_id, source_file, count(*) AS input_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
           count(*) FILTER (is_valid AND won IS NULL) AS superseded_rows, count(won) AS current_rows
    FROM ({STAGED_REGIONAL})
    LEFT JOIN (SELECT country, record_id, 1 AS won FROM ({CURRENT_REGIONAL})) USING (country, record_id)
    GROUP BY ALL"""

KEY_SKEW_PROFILE = " UNION ALL ".join(
    f"""(SELECT '{table}' AS source_table,
                row_number() OVER (ORDER BY count(*) DESC, member_id NULLS FIRST) AS skew_rank, member_id,
                count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
         FROM {table} GROUP BY member_id QUALIFY skew_rank <= 20)"""
    for table in ("member_feed_formal", "redemption_feed", "redemption_fact")
)

REDEMPTION_FEED_LATENESS = """
    SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_days,
           lags[(95 * len(lags) + 99) // 100] AS p95_lag_days, lags[-1] AS max_lag_days
    FROM (SELECT partner, count(*) AS row_count, count(*) FILTER (lag IS NULL) AS undated_rows,
                 count(*) FILTER (lag < 0) AS early_rows, list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
          FROM (SELECT partner, feed_date - txn_date AS lag FROM redemption_fact) GROUP BY partner)"""

_ARRIVALS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, batch_id, source_file, ingestion_ts FROM {table}"
    for table in FEEDS
)
FILE_DELIVERY_TIMELINESS = f"""
    SELECT source_table, batch_id, count(*) AS row_count, count(DISTINCT source_file) AS files,
           count(DISTINCT source_file) FILTER (delivery > 1) AS resent_files,
           count(DISTINCT source_file) FILTER (delivery = 1 AND delay > 0) AS late_files, max(delay) AS max_delay_days
    FROM (SELECT *, ingestion_ts::DATE - {day("batch_id", YEAR_FIRST_FORMAT)} AS delay,
                 rank() OVER (PARTITION BY source_table, batch_id, source_file ORDER BY ingestion_ts) AS delivery
          FROM ({_ARRIVALS}))
    GROUP BY ALL"""

AUDIT_UNREADABLE_REDEMPTION_VALUES = f"""
    WITH envelopes AS (
        SELECT * FROM (
            SELECT 'redemption_json_lines' AS source_table, record_id AS source_id, 1::BIGINT AS envelope_no,
                   source_file, batch_id, envelope
            FROM ({LINE_ENVELOPES})
            UNION ALL SELECT 'redemption_json_files', file_id, envelope_no, source_file, batch_id, envelope
            FROM ({FILE_ENVELOPES}))
        WHERE {is_envelope("envelope")}),
    elements AS (
        SELECT * EXCLUDE (envelope, parts), unnest(parts) AS element, generate_subscripts(parts, 1) AS element_no
        FROM (SELECT *, json_extract(envelope, '$.redemptions[*]') AS parts FROM envelopes)),
    sent AS (
        SELECT *, 'feed_date' AS field_name, envelope ->> 'feed_date' AS raw_value FROM envelopes
        UNION ALL BY NAME SELECT *, 'txn_date' AS field_name, element ->> 'txn_date' AS raw_value FROM elements
        UNION ALL BY NAME
        SELECT *, 'miles_redeemed' AS field_name, element ->> 'miles_redeemed' AS raw_value FROM elements)
    SELECT source_table, source_id, envelope_no, element_no, field_name, raw_value, source_file, batch_id
    FROM sent
    WHERE {trim_to_null("raw_value")} IS NOT NULL
          AND if(field_name = 'miles_redeemed', {whole("raw_value")} IS NULL, {day("raw_value", YEAR_FIRST_FORMAT)} IS NULL)"""

_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN r.{column} IS DISTINCT FROM c.{column} AND ('{column}', r.country) <> ('dob', 'AUS') THEN '{column}' END"
    for column in (
        "member_name",
        "tier_code",
        "dob",
        "enrollment_date",
        "flight_date",
        "country",
    )
)
RECONCILE_MEMBER_SOURCES = f"""
    WITH r AS ({CURRENT_REGIONAL}), c AS ({WAREHOUSE_MEMBER_LOAD})
    SELECT member_id, 'differs' AS finding, concat_ws(',', {_MISMATCHED_COLUMNS}) AS differing_fields,
           CASE WHEN r.enrollment_date > c.enrollment_date THEN 'regional'
                WHEN r.enrollment_date < c.enrollment_date THEN 'central'
                WHEN r.flight_date IS NOT DISTINCT FROM c.flight_date THEN 'tie'
                WHEN c.flight_date IS NULL OR r.flight_date > c.flight_date THEN 'regional'
                ELSE 'central' END AS newer_side,
           r.country AS regional_country, c.country AS central_country
    FROM r JOIN c USING (member_id) WHERE differing_fields <> ''
    UNION ALL SELECT member_id, 'regional_only', NULL, NULL, country, NULL FROM r ANTI JOIN c USING (member_id)
    UNION ALL SELECT member_id, 'central_only', NULL, NULL, NULL, country FROM c ANTI JOIN r USING (member_id)
              WHERE country IN ('USA', 'AUS', 'IND')"""
