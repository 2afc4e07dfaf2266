"""DuckDB reference SQL for the queries in ``warehouse``."""

from wingledger.queries.inputs_sql import (
    ALL_REPORTS,
    LANDED_RECORDS,
    LINE_REPORTS,
    TARGET_CODE,
    stage_formal,
)
from wingledger.queries.members_sql import (
    INCREMENTAL_MEMBER_MERGE,
    WAREHOUSE_MEMBER_LOAD,
)
from wingledger.queries.redemptions_sql import DEDUPE_TXNS, UPSERT_REDEMPTION_FACT

WAREHOUSE_BATCH = f"""
    SELECT country, tier_code, count(DISTINCT member_id) AS members, sum(miles_redeemed)::BIGINT AS total_miles
    FROM ({ALL_REPORTS}) JOIN ({WAREHOUSE_MEMBER_LOAD}) USING (member_id) GROUP BY ALL"""

RESTARTABLE_DAILY_LOAD = f"""
    WITH records AS MATERIALIZED ({stage_formal(LANDED_RECORDS)}),
    reports AS MATERIALIZED ({LINE_REPORTS}),
    days AS (SELECT batch_id FROM member_landing UNION SELECT batch_id FROM redemption_json_lines),
    known AS (
        SELECT batch_id, member_id FROM days, member_dim
        UNION SELECT days.batch_id, member_id FROM days JOIN records ON is_valid AND records.batch_id <= days.batch_id)
    SELECT batch_id,
           (SELECT count(*) FROM records r WHERE r.batch_id = days.batch_id) AS parsed_rows,
           (SELECT count(*) FROM records r WHERE r.batch_id = days.batch_id AND is_valid) AS valid_rows,
           (SELECT count(*) FROM records r WHERE r.batch_id = days.batch_id AND NOT is_valid) AS rejected_rows,
           (SELECT count(*) FROM known k WHERE k.batch_id = days.batch_id) AS dimension_rows,
           (SELECT count(*) FROM reports r WHERE r.batch_id = days.batch_id) AS fact_rows,
           (SELECT count(*) FROM reports r ANTI JOIN known USING (batch_id, member_id)
            WHERE r.batch_id = days.batch_id) AS orphan_rows
    FROM days"""

PUBLISH_COUNTRY_REDEMPTIONS = f"""
    WITH earlier AS (
        SELECT txn_id, {TARGET_CODE} AS previous_target_code FROM ({DEDUPE_TXNS}) JOIN member_dim USING (member_id))
    SELECT {TARGET_CODE} AS target_code, previous_target_code, member_id, member_name, tier_code,
           feed_date, txn_id, txn_date, partner, miles_redeemed, status
    FROM ({UPSERT_REDEMPTION_FACT}) JOIN ({INCREMENTAL_MEMBER_MERGE}) USING (member_id)
    LEFT JOIN earlier USING (txn_id)"""
