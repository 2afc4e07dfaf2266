"""DuckDB reference SQL for the queries in ``business``."""

from wingledger.queries.inputs_sql import (
    AGE,
    ALL_REPORTS,
    AS_OF,
    REPORT_ORDER,
    REPORT_RANK,
    STALE,
    STORED_TRANSACTIONS,
    best,
)

_COMPLETED_REDEMPTIONS = f"""
    SELECT * FROM ({STORED_TRANSACTIONS}) JOIN member_dim USING (member_id)
    WHERE status = 'COMPLETED' AND miles_redeemed >= 0"""


def _miles(status: str) -> str:
    total = f"sum(miles_redeemed) FILTER (status = '{status}' AND miles_redeemed >= 0)"
    return f"coalesce({total}, 0)::BIGINT AS {status.lower()}_miles"


MEMBERS_BY_COUNTRY = "SELECT country, count(*) AS members FROM member_dim GROUP BY ALL ORDER BY country NULLS LAST"

MILES_BY_COUNTRY_TIER = """
    SELECT country, tier_code, count(DISTINCT member_id) AS members, sum(miles_redeemed)::BIGINT AS total_miles
    FROM redemption_fact JOIN member_dim USING (member_id) GROUP BY ALL
    ORDER BY country NULLS LAST, tier_code NULLS LAST"""

COMPLETED_MILES_ROLLUP = f"""
    SELECT CASE grouping(country, tier_code) WHEN 0 THEN 'tier' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
           country, tier_code, count(*) AS txns, count(DISTINCT member_id) AS members,
           coalesce(sum(miles_redeemed), 0)::BIGINT AS total_miles
    FROM ({_COMPLETED_REDEMPTIONS}) GROUP BY ROLLUP (country, tier_code)"""

TOP_REDEEMERS = f"""
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY total_miles DESC, member_id) AS country_rank,
           * EXCLUDE (country)
    FROM (SELECT country, member_id, member_name, tier_code, count(*) AS txns,
                 sum(miles_redeemed)::BIGINT AS total_miles
          FROM ({_COMPLETED_REDEMPTIONS}) GROUP BY ALL)
    QUALIFY country_rank <= 10"""

MEMBER_REDEMPTION_SUMMARY = f"""
    WITH txns AS ({STORED_TRANSACTIONS}),
    favourites AS (
        SELECT member_id, first(partner ORDER BY n DESC, partner) AS top_partner
        FROM (SELECT member_id, partner, count(*) AS n FROM txns WHERE partner IS NOT NULL GROUP BY ALL)
        GROUP BY member_id)
    SELECT member_id, country, tier_code, {STALE} AS stale_member, count(txn_id) AS txns, {_miles("COMPLETED")},
           {_miles("PENDING")}, max(txn_date) AS last_txn_date, top_partner
    FROM member_dim LEFT JOIN txns USING (member_id) LEFT JOIN favourites USING (member_id)
    GROUP BY member_id, country, tier_code, flight_date, top_partner"""

STALE_MEMBERS_BY_SEGMENT = f"""
    SELECT country, tier_code, (floor({AGE} / 10) * 10)::BIGINT AS age_band, count(*) AS members,
           count(*) FILTER ({STALE}) AS stale_members, count(*) FILTER (flight_date IS NULL) AS unknown_members,
           stale_members / nullif(count(flight_date), 0) AS stale_share
    FROM member_dim GROUP BY country, tier_code, age_band"""

PARTNER_MONTHLY_MILES = f"""
    SELECT *, (sum(completed_miles) OVER (PARTITION BY partner ORDER BY txn_month))::BIGINT AS completed_to_date
    FROM (SELECT partner, date_trunc('month', txn_date)::DATE AS txn_month, count(*) AS txns,
                 {_miles("COMPLETED")}, {_miles("PENDING")}, {_miles("CANCELLED")}
          FROM ({STORED_TRANSACTIONS}) WHERE txn_date IS NOT NULL GROUP BY partner, txn_month)"""

_OLDEST_FIRST = ", ".join(f"{name} NULLS FIRST" for name in REPORT_RANK)
TXN_STATUS_TRANSITIONS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {_OLDEST_FIRST}) AS n
        FROM (SELECT DISTINCT * FROM redemption_fact))
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
           count(*) FILTER (a.member_id <> b.member_id OR a.txn_date IS DISTINCT FROM b.txn_date
                            OR a.partner IS DISTINCT FROM b.partner
                            OR a.miles_redeemed IS DISTINCT FROM b.miles_redeemed) AS conflicts,
           avg(b.feed_date - a.feed_date) AS mean_days, max(b.feed_date - a.feed_date) AS max_days
    FROM numbered a JOIN numbered b ON a.txn_id = b.txn_id AND a.n + 1 = b.n GROUP BY a.status, b.status"""

PENDING_REDEMPTION_AGING = f"""
    SELECT txn_id, member_id, partner, miles_redeemed, pending_since, {AS_OF} - pending_since AS days_pending
    FROM ({best(ALL_REPORTS, "txn_id", REPORT_ORDER)})
    JOIN (SELECT txn_id, min(feed_date) AS pending_since FROM ({ALL_REPORTS}) WHERE status = 'PENDING' GROUP BY ALL)
         USING (txn_id)
    WHERE status = 'PENDING'"""
