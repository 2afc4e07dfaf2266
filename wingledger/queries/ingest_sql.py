"""DuckDB reference SQL for the queries in ``ingest``."""

from wingledger.queries.inputs_sql import (
    FORMAL_FIELDS,
    LANDED_OBJECTS,
    LANDED_RECORDS,
    REGIONAL_FIELDS,
    RULES,
    STAGED_COLUMNS,
    STAGED_FORMAL,
    STAGED_REGIONAL,
    TARGET_COLUMNS,
    VALID_FORMAL,
    is_envelope,
    try_parse_json,
    stage_formal,
    stage_regional,
)

_REGIONAL_COLUMNS = {
    "USA": (
        "unique_id",
        "member_name",
        "tier_type",
        "date_of_birth",
        "date_of_enrollment",
        "date_of_flight",
    ),
    "AUS": ("id", "name", "tier_code", "enrollment_date", "flight_date"),
    "IND": (
        "id",
        "name",
        "dob",
        "tier_code",
        "enrollment_date",
        "individual_or_corporate",
        "flight_date",
    ),
}


def _json_object(columns: tuple[str, ...], table: str) -> str:
    return f"json_object({', '.join(f'{name!r}, {table}.{name}' for name in columns)})::VARCHAR"


STAGE_FORMAL_MEMBERS = f"SELECT {STAGED_COLUMNS} FROM ({STAGED_FORMAL})"

STAGE_REGIONAL_MEMBERS = f"""
    SELECT record_id, {TARGET_COLUMNS}, ingestion_ts, individual_or_corporate,
           {", ".join(f"{violation} AS dq_{name}" for name, violation in RULES.items())}
    FROM ({STAGED_REGIONAL})"""

ELIGIBLE_MEMBERS = f"SELECT {STAGED_COLUMNS} FROM ({VALID_FORMAL})"

MEMBER_QUARANTINE = f"""
    SELECT rejected.*, {_json_object(FORMAL_FIELDS, "raw")} AS raw_payload
    FROM (SELECT record_id, member_id, source_file, batch_id,
                 concat_ws(',', {", ".join(f"CASE WHEN {violation} THEN '{name}' END" for name, violation in RULES.items())})
                     AS rejection_reason
          FROM ({STAGED_FORMAL}) WHERE NOT is_valid) rejected
    JOIN member_feed_formal raw USING (record_id)"""

RELOAD_RESENT_FILES = f"""
    SELECT {STAGED_COLUMNS}, source_file FROM ({STAGED_FORMAL})
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY batch_id, source_file)"""


def _csv_fields(line: str) -> str:
    pattern = '"(?:[^"]|"")*"|[^",]*'
    unquoted = """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    fields = f"regexp_extract_all({line} || ',', '({pattern}),', 1)"
    return f"CASE WHEN regexp_full_match({line}, '({pattern})(,({pattern}))*') THEN [{unquoted} FOR f IN {fields}] END"


def _regional_csv_lines(country: str) -> str:
    columns = _REGIONAL_COLUMNS[country]
    return f"""(
        SELECT file_id, batch_id, {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in columns)}
        FROM csv_lines
        WHERE country = '{country}' AND len(fields) = len(header)
          AND {" AND ".join(f"len([h FOR h IN header IF h = '{name}']) = 1" for name in columns)})"""


READ_MEMBER_CSV_FILES = rf"""
    WITH csv_files AS (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM member_csv_files),
    csv_lines AS (
        SELECT *, {_csv_fields("line")} AS fields
        FROM (SELECT file_id, batch_id, country, {_csv_fields("lines[1]")} AS header, unnest(lines[2:]) AS line
              FROM csv_files)
        WHERE line <> '')
    SELECT file_id, batch_id, {REGIONAL_FIELDS}
    FROM ({stage_regional(*map(_regional_csv_lines, _REGIONAL_COLUMNS), "file_id, batch_id")})"""

LAND_RAW_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{country}' AS layout, record_id, source_file, batch_id, ingestion_ts,
               {_json_object(columns, "feed")} AS raw_record
        FROM member_feed_{country.lower()} feed"""
    for country, columns in _REGIONAL_COLUMNS.items()
)

PARSE_LANDED_MEMBERS = f"""
    SELECT record_id, {", ".join(FORMAL_FIELDS)}, source_file, batch_id, ingestion_ts FROM ({LANDED_RECORDS})"""

LANDED_SCHEMA_DRIFT = f"""
    SELECT batch_id, field_name, json_type, count(DISTINCT record_id) AS records,
           field_name IN {FORMAL_FIELDS} AS is_expected,
           min(batch_id) OVER (PARTITION BY field_name, json_type) AS first_batch_id
    FROM (SELECT record_id, batch_id, entry.key AS field_name,
                 CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                      WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                      ELSE lower(entry.type) END AS json_type
          FROM ({LANDED_OBJECTS}), json_each(payload) entry)
    GROUP BY batch_id, field_name, json_type"""

EVOLVE_MEMBER_SCHEMA = f"""
    SELECT {STAGED_COLUMNS}, payload ->> 'home_airport' AS home_airport,
           coalesce(array_to_string(list_sort(list_distinct(
               [k FOR k IN json_keys(payload) IF k NOT IN {(*FORMAL_FIELDS, "home_airport")}])), ','), '')
               AS refused_fields
    FROM ({stage_formal(LANDED_RECORDS)})"""


def _unreadable_rows(
    table: str, id_column: str, text_column: str, shape_check: str
) -> str:
    return rf"""
        SELECT DISTINCT '{table}' AS source_table, {id_column} AS source_id, source_file, batch_id,
               CASE WHEN regexp_full_match(coalesce({text_column}, ''), '[ \t\r\n]*') THEN 'blank'
                    WHEN NOT json_valid({text_column}) THEN 'malformed' ELSE 'wrong_shape' END AS rejection_reason
        FROM (SELECT *, {try_parse_json(text_column)} AS payload FROM {table}) WHERE NOT coalesce({shape_check}, false)"""


QUARANTINE_UNREADABLE_JSON = " UNION ALL ".join(
    [
        _unreadable_rows(
            "member_landing", "record_id", "raw_record", "json_type(payload) = 'OBJECT'"
        ),
        _unreadable_rows(
            "redemption_json_lines", "record_id", "json_text", is_envelope("payload")
        ),
        _unreadable_rows(
            "redemption_json_files",
            "file_id",
            "file_text",
            "json_type(payload) IN ('OBJECT', 'ARRAY')",
        ),
    ]
)
