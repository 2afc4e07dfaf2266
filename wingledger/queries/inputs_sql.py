"""DuckDB SQL for inputs shared across queries. Each table is registered as a view of the same name."""

AS_OF = "DATE '2022-08-15'"

# Each date format is a pair: the regex the entire string must match, and the strptime pattern.
ISO_FORMAT = ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
YEAR_FIRST_FORMAT = ("[0-9]{8}", "%Y%m%d")
DAY_FIRST_FORMAT = ("[0-9]{8}", "%d%m%Y")
MONTH_FIRST_FORMAT = ("[0-9]{7,8}", "%m%d%Y")
US_SLASH_FORMAT = ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def trim_to_null(expr: str) -> str:
    """Build SQL that trims surrounding spaces and converts empty strings to null."""
    return f"nullif(trim({expr}, ' '), '')"


def day(expr: str, date_format: tuple[str, str]) -> str:
    """Build SQL that strictly parses a date, returning null for invalid input."""
    regex, pattern = date_format
    padded = f"lpad({expr}, 8, '0')" if date_format == MONTH_FIRST_FORMAT else expr
    parsed = f"try_strptime({padded}, '{pattern}')"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') AND year({parsed}) > 0 THEN {parsed}::DATE END"


def whole(expr: str) -> str:
    """Build SQL that parses a numeric string as BIGINT, rounding half away from zero."""
    regex = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    rounded = f"round(TRY_CAST(trim({expr}, ' ') AS DECIMAL(38, 18)))"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') THEN TRY_CAST({rounded} AS BIGINT) END"


AGE = f"(2022 - year(dob) - (strftime(dob, '%m%d') > strftime({AS_OF}, '%m%d'))::INT)::BIGINT"
STALE = f"{AS_OF} - flight_date > 90"

RULES = {
    "member_id_missing": "member_id IS NULL",
    "name_missing": "member_name IS NULL",
    "enrollment_missing": "enrollment_date IS NULL",
    "invalid_tier": "coalesce(tier_code NOT IN ('PLT', 'GLD', 'SLV'), true)",
    "flight_before_enrollment": "coalesce(flight_date < enrollment_date, false)",
    "future_dob": f"coalesce(dob > {AS_OF}, false)",
}
VALID = f"NOT ({' OR '.join(RULES.values())})"

PROFILE = """member_id, member_name, enrollment_date, flight_date, tier_code, agent_name, state, country,
    post_code, dob, active_member"""
STAGED_COLUMNS = f"record_id, {PROFILE}, age, stale_member, batch_id, ingestion_ts"
REGIONAL_FIELDS = (
    "member_id, member_name, tier_code, dob, enrollment_date, flight_date, country"
)
TARGET_COLUMNS = f"{REGIONAL_FIELDS}, age, stale_member, batch_id"
TRANSACTION_COLUMNS = (
    "member_id, feed_date, txn_id, txn_date, partner, miles_redeemed, status"
)
REPORT_COLUMNS = f"{TRANSACTION_COLUMNS}, ingestion_ts"

MEMBER_ORDER = """enrollment_date DESC NULLS LAST, flight_date DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
    record_id DESC NULLS LAST, country"""
REPORT_RANK = (
    "feed_date",
    "ingestion_ts",
    "member_id",
    "txn_date",
    "partner",
    "miles_redeemed",
    "status",
)
REPORT_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in REPORT_RANK)
IS_CODE = "coalesce(regexp_full_match({0}, '[A-Z]{{3}}'), false)".format
TARGET_CODE = f"CASE WHEN {IS_CODE('country')} THEN country ELSE 'UNROUTED' END"


def with_quality_checks(query: str) -> str:
    """Build SQL that adds age, staleness and validity columns to typed member rows."""
    return f"SELECT *, {AGE} AS age, {STALE} AS stale_member, {VALID} AS is_valid FROM ({query})"


def stage_formal(query: str) -> str:
    """Build SQL that stages rows in the formal layout."""
    return with_quality_checks(f"""
        SELECT * REPLACE ({trim_to_null("member_id")} AS member_id, {trim_to_null("member_name")} AS member_name,
                          upper({trim_to_null("tier_code")}) AS tier_code, upper(country) AS country),
               {day("enrollment_date_raw", YEAR_FIRST_FORMAT)} AS enrollment_date,
               {day("flight_date_raw", YEAR_FIRST_FORMAT)} AS flight_date,
               {day("dob_raw", DAY_FIRST_FORMAT)} AS dob,
               {whole("post_code_raw")} AS post_code
        FROM ({query})""")


def stage_regional(usa: str, aus: str, ind: str, passthrough_columns: str) -> str:
    """Build SQL that stages and unions the three regional layouts, retaining ``passthrough_columns``."""

    def normalize_feed(
        source: str, country: str, columns: str, fmt: tuple[str, str]
    ) -> str:
        member_id, name, tier, dob, enrollment, flight, member_type = columns.replace(
            "-", "NULL::VARCHAR"
        ).split()
        return f"""
            SELECT {trim_to_null(member_id)} AS member_id, {trim_to_null(name)} AS member_name, upper({trim_to_null(tier)}) AS tier_code,
                   {day(dob, fmt)} AS dob, {day(enrollment, fmt)} AS enrollment_date, {day(flight, fmt)} AS flight_date,
                   '{country}' AS country, nullif({member_type}, '') AS individual_or_corporate, {passthrough_columns}
            FROM {source}"""

    regional_queries = [
        normalize_feed(
            usa,
            "USA",
            "unique_id member_name tier_type date_of_birth date_of_enrollment date_of_flight -",
            ISO_FORMAT,
        ),
        normalize_feed(
            aus,
            "AUS",
            "id name tier_code - enrollment_date flight_date -",
            MONTH_FIRST_FORMAT,
        ),
        normalize_feed(
            ind,
            "IND",
            "id name tier_code dob enrollment_date flight_date individual_or_corporate",
            US_SLASH_FORMAT,
        ),
    ]
    return with_quality_checks(" UNION ALL ".join(regional_queries))


def best(query: str, key: str, order_by: str) -> str:
    """Build SQL that deduplicates on ``key``, keeping the first row by ``order_by``."""
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def latest_valid_records(query: str) -> str:
    """Build SQL that selects the latest valid record for each member."""
    return best(f"SELECT * FROM ({query}) WHERE is_valid", "member_id", MEMBER_ORDER)


STAGED_FORMAL = stage_formal("SELECT * FROM member_feed_formal")
VALID_FORMAL = f"SELECT * FROM ({STAGED_FORMAL}) WHERE is_valid"
CURRENT_FORMAL = latest_valid_records(STAGED_FORMAL)
STAGED_REGIONAL = stage_regional(
    "member_feed_usa",
    "member_feed_aus",
    "member_feed_ind",
    "record_id, source_file, batch_id, ingestion_ts",
)
CURRENT_REGIONAL = latest_valid_records(STAGED_REGIONAL)

FEED_ELEMENTS = f"""
    SELECT member_id, {day("feed_date", YEAR_FIRST_FORMAT)} AS feed_date, element.txn_id,
           {day("element.txn_date", YEAR_FIRST_FORMAT)} AS txn_date, element.partner, element.miles_redeemed,
           upper(element.status) AS status, ingestion_ts, batch_id, element IS NOT NULL AS is_txn
    FROM (SELECT *, unnest(CASE WHEN len(redemptions) > 0 THEN redemptions ELSE [NULL] END) AS element
          FROM redemption_feed)"""
HAS_KEYS = "member_id IS NOT NULL AND feed_date IS NOT NULL AND txn_id IS NOT NULL"
FEED_REPORTS = (
    f"SELECT {REPORT_COLUMNS}, batch_id FROM ({FEED_ELEMENTS}) WHERE {HAS_KEYS}"
)
ALL_REPORTS = f"SELECT {REPORT_COLUMNS} FROM redemption_fact UNION ALL SELECT {REPORT_COLUMNS} FROM ({FEED_REPORTS})"
STORED_TRANSACTIONS = best("SELECT * FROM redemption_fact", "txn_id", REPORT_ORDER)


def try_parse_json(expr: str) -> str:
    """Build SQL that parses a string as JSON, returning null if it is malformed."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def is_envelope(expr: str) -> str:
    """Build a predicate for JSON objects whose redemptions are absent, null, or an array of objects and nulls."""
    redemptions_type = f"coalesce(json_type({expr}, '$.redemptions'), 'NULL')"
    has_valid_elements = (
        f"list_has_all(['OBJECT', 'NULL'], json_type({expr}, '$.redemptions[*]'))"
    )
    has_valid_redemptions = f"({redemptions_type} = 'NULL' OR {redemptions_type} = 'ARRAY' AND {has_valid_elements})"
    return f"coalesce(json_type({expr}) = 'OBJECT' AND {has_valid_redemptions}, false)"


def json_elements(query: str, predicate: str = is_envelope("envelope")) -> str:
    """Build SQL that explodes envelopes matching ``predicate`` into typed rows; an empty envelope yields one row."""
    return f"""
        SELECT * EXCLUDE (envelope, elements, element), envelope ->> 'member_id' AS member_id,
               {day("(envelope ->> 'feed_date')", YEAR_FIRST_FORMAT)} AS feed_date, element ->> 'txn_id' AS txn_id,
               {day("(element ->> 'txn_date')", YEAR_FIRST_FORMAT)} AS txn_date, element ->> 'partner' AS partner,
               {whole("(element ->> 'miles_redeemed')")} AS miles_redeemed, upper(element ->> 'status') AS status
        FROM (SELECT *, unnest(CASE WHEN len(elements) > 0 THEN elements ELSE [NULL] END) AS element,
                     generate_subscripts(elements, 1) AS element_no
              FROM (SELECT *, json_extract(envelope, '$.redemptions[*]') AS elements
                    FROM ({query}) WHERE {predicate}))"""


LINE_ENVELOPES = f"""
    SELECT record_id, source_file, batch_id, ingestion_ts, {try_parse_json("json_text")} AS envelope
    FROM redemption_json_lines"""
FILE_ENVELOPES = f"""
    SELECT file_id, source_file, batch_id, unnest(parts) AS envelope, generate_subscripts(parts, 1) AS envelope_no
    FROM (SELECT *, if(json_type(payload) = 'ARRAY', json_extract(payload, '$[*]'), [payload]) AS parts
          FROM (SELECT *, {try_parse_json("file_text")} AS payload FROM redemption_json_files))"""
_HAS_ARRAY = "json_type(envelope, '$.redemptions') = 'ARRAY'"
LINE_ELEMENTS = json_elements(LINE_ENVELOPES)
LINE_REPORTS = (
    f"SELECT * FROM ({json_elements(LINE_ENVELOPES, _HAS_ARRAY)}) WHERE {HAS_KEYS}"
)

FORMAL_FIELDS = (
    "member_name",
    "member_id",
    "enrollment_date_raw",
    "flight_date_raw",
    "tier_code",
    "agent_name",
    "state",
    "country",
    "post_code_raw",
    "dob_raw",
    "active_member",
)
LANDED_OBJECTS = f"""
    SELECT * FROM (SELECT DISTINCT record_id, source_file, batch_id, ingestion_ts, {try_parse_json("raw_record")} AS payload
                   FROM member_landing)
    WHERE json_type(payload) = 'OBJECT'"""
LANDED_RECORDS = f"""
    SELECT *, {", ".join(f"payload ->> '{name}' AS {name}" for name in FORMAL_FIELDS)} FROM ({LANDED_OBJECTS})"""
