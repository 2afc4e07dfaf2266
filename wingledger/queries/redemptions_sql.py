"""DuckDB reference SQL for the queries in ``redemptions``."""

from wingledger.queries.inputs_sql import (
    ALL_REPORTS,
    CURRENT_FORMAL,
    FEED_ELEMENTS,
    FEED_REPORTS,
    LINE_REPORTS,
    REPORT_COLUMNS,
    REPORT_ORDER,
    STORED_TRANSACTIONS,
    TRANSACTION_COLUMNS,
    VALID_FORMAL,
    best,
    trim_to_null,
)
from wingledger.queries.members_sql import MEMBER_HISTORY

_ENRICHED = "member_id, member_name, country, tier_code, txn_id, txn_date, partner, miles_redeemed, status"

_VALIDATED_REDEMPTIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY txn_id, reasons ORDER BY {REPORT_ORDER}, batch_id DESC) AS place
    FROM (SELECT *, concat_ws(',',
              CASE WHEN {trim_to_null("member_id")} IS NULL THEN 'member_id_missing' END,
              CASE WHEN {trim_to_null("txn_id")} IS NULL THEN 'txn_id_missing' END,
              CASE WHEN feed_date IS NULL THEN 'bad_feed_date' END,
              CASE WHEN txn_date IS NULL THEN 'bad_txn_date' END,
              CASE WHEN miles_redeemed < 0 THEN 'negative_miles' END,
              CASE WHEN status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED') THEN 'unknown_status' END,
              CASE WHEN {trim_to_null("member_id")} IS NOT NULL AND member_id NOT IN (SELECT member_id FROM member_dim)
                   THEN 'orphan' END) AS reasons
          FROM ({FEED_ELEMENTS}) WHERE is_txn)"""

FLATTEN_ALL_ENVELOPES = f"SELECT {TRANSACTION_COLUMNS} FROM ({FEED_ELEMENTS})"

FLATTEN_REDEMPTION_FEED = FEED_REPORTS

FLATTEN_JSON_PAYLOADS = f"SELECT record_id, element_no, {TRANSACTION_COLUMNS}, batch_id FROM ({LINE_REPORTS})"

FLATTEN_VARIANT_FEED = f"SELECT {TRANSACTION_COLUMNS} FROM ({LINE_REPORTS})"

REDEMPTIONS_ENRICHED = (
    f"SELECT {_ENRICHED} FROM redemption_fact JOIN member_dim USING (member_id)"
)

WAREHOUSE_REDEMPTION_LOAD = (
    f"SELECT {_ENRICHED} FROM ({ALL_REPORTS}) JOIN member_dim USING (member_id)"
)

VALIDATED_REDEMPTION_LOAD = f"SELECT {REPORT_COLUMNS} FROM ({_VALIDATED_REDEMPTIONS}) WHERE reasons = '' AND place = 1"

REDEMPTION_QUARANTINE = f"""
    SELECT member_id, txn_id, batch_id, coalesce(nullif(reasons, ''), 'duplicate_txn') AS rejection_reason
    FROM ({_VALIDATED_REDEMPTIONS}) WHERE reasons <> '' OR place > 1"""

DEDUPE_TXNS = STORED_TRANSACTIONS

_STORED_AND_INCOMING = f"SELECT *, true AS stored FROM redemption_fact UNION ALL SELECT {REPORT_COLUMNS}, false FROM ({FEED_REPORTS})"
UPSERT_REDEMPTION_FACT = f"""
    SELECT {REPORT_COLUMNS},
           CASE WHEN stored THEN 'kept' WHEN txn_id IN (SELECT txn_id FROM redemption_fact) THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM ({best(_STORED_AND_INCOMING, "txn_id", f"{REPORT_ORDER}, stored DESC")})"""

REPLAY_ORPHAN_REDEMPTIONS = f"""
    SELECT {TRANSACTION_COLUMNS}, released_batch_id, country, tier_code
    FROM redemption_fact
    ANTI JOIN member_dim USING (member_id)
    JOIN (SELECT member_id, country, tier_code FROM ({CURRENT_FORMAL})) USING (member_id)
    JOIN (SELECT member_id, min(batch_id) AS released_batch_id FROM ({VALID_FORMAL}) GROUP BY ALL) USING (member_id)"""

REDEMPTIONS_AT_MEMBER_VERSION = f"""
    WITH versions AS ({MEMBER_HISTORY})
    SELECT r.batch_id, r.member_id, r.txn_id, r.miles_redeemed, r.status, past.member_id IS NOT NULL AS member_known,
           past.country AS country_then, past.tier_code AS tier_then,
           latest.country AS country_now, latest.tier_code AS tier_now
    FROM ({FEED_REPORTS}) r
    LEFT JOIN versions past ON past.member_id = r.member_id
         AND coalesce(past.from_batch_id <= r.batch_id, true) AND coalesce(past.to_batch_id > r.batch_id, true)
    LEFT JOIN (SELECT * FROM versions WHERE to_batch_id IS NULL) latest ON latest.member_id = r.member_id"""
