"""DuckDB reference SQL for the queries in ``matching``. Some compare all pairs, which is only viable on test data."""

from wingledger.queries.inputs_sql import CURRENT_FORMAL, VALID_FORMAL

LINK_MEMBER_ACCOUNTS = f"""
    WITH RECURSIVE identities AS MATERIALIZED (
        SELECT DISTINCT member_id, dob, lower(member_name) AS name FROM ({VALID_FORMAL})),
    links AS MATERIALIZED (
        SELECT DISTINCT a.member_id AS here, b.member_id AS there
        FROM identities a JOIN identities b USING (dob, name)),
    reach (member_id, other) AS (
        SELECT member_id, member_id FROM identities
        UNION SELECT member_id, there FROM reach JOIN links ON other = here)
    SELECT member_id, min(other) AS person_id, count(DISTINCT other) AS accounts FROM reach GROUP BY member_id"""

# DuckDB's levenshtein counts bytes, so first map the characters in each pair of names to single-byte codes.
FUZZY_MEMBER_MATCHES = f"""
    WITH pairs AS (
        SELECT new.member_id AS new_member_id, stored.member_id AS stored_member_id,
               string_split(lower(new.member_name), '') AS a, string_split(lower(stored.member_name), '') AS b,
               list_distinct(a || b) AS alphabet
        FROM ({CURRENT_FORMAL}) new JOIN member_dim stored USING (dob)
        WHERE new.member_id NOT IN (SELECT member_id FROM member_dim))
    SELECT new_member_id, stored_member_id,
           levenshtein(array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN a], ''),
                       array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN b], '')) AS name_distance
    FROM pairs WHERE name_distance <= 2"""

_ID_NUMBER = r"TRY_CAST(regexp_extract(member_id, '^[\pL\pZ\s#-]*([0-9]+)[\pZ\s]*$', 1) AS HUGEINT) AS number"
MATCH_ORPHAN_IDS = f"""
    SELECT orphan.member_id AS orphan_member_id, stored.member_id, count(*) AS orphan_rows,
           coalesce(sum(miles_redeemed), 0)::BIGINT AS orphan_miles
    FROM (SELECT *, {_ID_NUMBER} FROM redemption_fact ANTI JOIN member_dim USING (member_id)) orphan
    JOIN (SELECT number, any_value(member_id) AS member_id
          FROM (SELECT member_id, {_ID_NUMBER} FROM member_dim) GROUP BY number HAVING count(*) = 1) stored
         USING (number)
    GROUP BY ALL"""

UNIFY_PARTNER_NAMES = r"""
    SELECT partner, first(partner) OVER (PARTITION BY letters ORDER BY row_count DESC, partner) AS usual_spelling,
           row_count
    FROM (SELECT partner, lower(regexp_replace(partner, '[\pZ\pP\s]', '', 'g')) AS letters, count(*) AS row_count
          FROM redemption_fact GROUP BY ALL)
    WHERE length(letters) > 0"""
