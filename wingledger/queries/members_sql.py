"""DuckDB reference SQL for the queries in ``members``."""

from wingledger.queries.inputs_sql import (
    AGE,
    CURRENT_FORMAL,
    IS_CODE,
    MEMBER_ORDER,
    PROFILE,
    RULES,
    STAGED_COLUMNS,
    STAGED_FORMAL,
    STALE,
    TARGET_CODE,
    VALID,
    VALID_FORMAL,
    best,
    latest_valid_records,
)

_MEMBER_CANDIDATES = f"""
    SELECT {PROFILE}, updated_ts AS ingestion_ts, NULL::BIGINT AS record_id, NULL::VARCHAR AS batch_id FROM member_dim
    UNION ALL SELECT {PROFILE}, ingestion_ts, record_id, batch_id FROM ({VALID_FORMAL})"""

LATEST_VALID_MEMBERS = f"SELECT {STAGED_COLUMNS} FROM ({CURRENT_FORMAL})"

LATEST_MEMBER_RECORDS = f"""
    SELECT {STAGED_COLUMNS},
           CASE WHEN is_valid THEN 'current' WHEN member_id IN (SELECT member_id FROM ({VALID_FORMAL})) THEN 'held_back'
                ELSE 'dropped' END AS outcome
    FROM ({best(STAGED_FORMAL, "member_id", MEMBER_ORDER)}) WHERE member_id IS NOT NULL"""

WAREHOUSE_MEMBER_LOAD = f"""
    WITH latest AS ({CURRENT_FORMAL})
    SELECT {PROFILE}, age, stale_member, TIMESTAMP '2022-08-16' AS updated_ts,
           CASE WHEN member_id IN (SELECT member_id FROM member_dim) THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM latest
    UNION ALL SELECT *, 'kept' FROM member_dim ANTI JOIN latest USING (member_id)"""

INCREMENTAL_MEMBER_MERGE = f"""
    SELECT {PROFILE}, {AGE} AS age, {STALE} AS stale_member, record_id
    FROM ({best(_MEMBER_CANDIDATES, "member_id", MEMBER_ORDER)})"""

_CORRECTED = f"""
    SELECT * REPLACE (CASE tier_code WHEN 'GOLD' THEN 'GLD' WHEN 'P L T' THEN 'PLT' ELSE tier_code END AS tier_code)
    FROM ({STAGED_FORMAL}) WHERE NOT is_valid"""
_RELEASED = f"SELECT {PROFILE}, ingestion_ts, record_id, batch_id FROM ({_CORRECTED}) WHERE {VALID}"
_LATEST_AFTER_REPLAY = best(
    f"{_MEMBER_CANDIDATES} UNION ALL {_RELEASED}", "member_id", MEMBER_ORDER
)
_REJECTION_REASONS = ", ".join(
    f"CASE WHEN {violation} THEN '{name}' END" for name, violation in RULES.items()
)
REPLAY_MEMBER_QUARANTINE = f"""
    SELECT record_id, batch_id, member_id, tier_code, nullif(concat_ws(',', {_REJECTION_REASONS}), '') AS rejection_reason,
           CASE WHEN rejection_reason IS NOT NULL THEN 'rejected'
                WHEN record_id IN (SELECT record_id FROM ({_LATEST_AFTER_REPLAY})) THEN 'current'
                ELSE 'superseded' END AS outcome
    FROM ({_CORRECTED})"""

WITHDRAW_MEMBER_BATCH = f"""
    SELECT member_id, old.record_id AS old_record_id,
           CASE WHEN new.record_id IS NULL THEN 'removed' ELSE 'reverted' END AS repair, new.record_id, new.batch_id,
           new.member_name, new.enrollment_date, new.flight_date, new.tier_code, new.country
    FROM ({CURRENT_FORMAL}) old
    LEFT JOIN ({latest_valid_records(f"SELECT * FROM ({STAGED_FORMAL}) WHERE batch_id <> '20220810'")}) new USING (member_id)
    WHERE old.batch_id = '20220810'"""

REFRESH_AGE_AND_STALENESS = f"""
    SELECT * FROM (SELECT member_id, age AS old_age, {AGE} AS age,
                          stale_member AS old_stale_member, {STALE} AS stale_member
                   FROM member_dim)
    WHERE age IS DISTINCT FROM old_age OR stale_member IS DISTINCT FROM old_stale_member"""

COUNTRY_VIEWS = """
    SELECT view_name, member_dim.*
    FROM member_dim
    JOIN (VALUES ('table_india', 'IND'), ('table_usa', 'USA'), ('table_aus', 'AUS'))
         views (view_name, country) USING (country)"""

COUNTRY_ROUTING = f"SELECT {TARGET_CODE} AS target_code, * FROM member_dim"

COUNTRY_TARGET_CHANGES = f"""
    WITH old AS (SELECT {TARGET_CODE} AS target_code, {PROFILE} FROM member_dim),
         new AS (SELECT {TARGET_CODE} AS target_code, {PROFILE} FROM ({INCREMENTAL_MEMBER_MERGE}))
    SELECT target_code, 'delete' AS change_type, {PROFILE} FROM old ANTI JOIN new USING (target_code, member_id)
    UNION ALL SELECT target_code, 'insert', {PROFILE} FROM new ANTI JOIN old USING (target_code, member_id)
    UNION ALL SELECT target_code, 'update', {PROFILE}
              FROM (SELECT * FROM new EXCEPT SELECT * FROM old) SEMI JOIN old USING (target_code, member_id)"""

MEMBER_HISTORY = f"""
    WITH candidates AS ({_MEMBER_CANDIDATES}),
    states AS (
        SELECT member_id, days.batch_id, country, tier_code
        FROM (SELECT DISTINCT member_id, batch_id FROM candidates) days JOIN candidates USING (member_id)
        WHERE candidates.batch_id IS NULL OR candidates.batch_id <= days.batch_id
        QUALIFY row_number() OVER (PARTITION BY member_id, days.batch_id ORDER BY {MEMBER_ORDER}) = 1),
    starts AS (
        SELECT * FROM states WINDOW w AS (PARTITION BY member_id ORDER BY batch_id NULLS FIRST)
        QUALIFY row_number() OVER w = 1 OR country IS DISTINCT FROM lag(country) OVER w
                OR tier_code IS DISTINCT FROM lag(tier_code) OVER w)
    SELECT member_id, row_number() OVER w AS version_no, country, tier_code, batch_id AS from_batch_id,
           lead(batch_id) OVER w AS to_batch_id
    FROM starts WINDOW w AS (PARTITION BY member_id ORDER BY batch_id NULLS FIRST)"""

MEMBER_MOVES = f"""
    WITH versions AS ({MEMBER_HISTORY})
    SELECT a.country AS from_country, b.country AS to_country, count(*) AS moves, count(DISTINCT a.member_id) AS members
    FROM versions a JOIN versions b ON a.member_id = b.member_id AND a.version_no + 1 = b.version_no
    WHERE a.country <> b.country AND {IS_CODE("a.country")} AND {IS_CODE("b.country")}
    GROUP BY ALL"""

MEMBER_TIER_CHANGES = f"""
    WITH versions AS (SELECT * FROM ({MEMBER_HISTORY}) WHERE tier_code IN ('PLT', 'GLD', 'SLV'))
    SELECT a.tier_code AS from_tier, b.tier_code AS to_tier, count(*) AS changes,
           count(DISTINCT a.member_id) AS members,
           CASE WHEN a.tier_code = 'SLV' OR b.tier_code = 'PLT' THEN 'upgrade' ELSE 'downgrade' END AS direction
    FROM versions a JOIN versions b ON a.member_id = b.member_id AND a.version_no + 1 = b.version_no
    WHERE a.tier_code <> b.tier_code
    GROUP BY ALL"""
