"""DuckDB equivalents of the queries expressible in SQL. All-pairs comparison limits them to small tables."""

from wingledger.llm.queries import BLOCKED_DOMAINS, URL_RULES

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

TEXT_METRICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS three
    FROM texts
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM repeated GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(text) - length(regexp_replace(text, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD}) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
    )) AS shingle
    FROM texts WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           '.' || regexp_replace(string_split(host, '@')[-1], '\.?(:[0-9]*)?$', '') AS dotted,
           len(list_filter({list(BLOCKED_DOMAINS)}, lambda domain: ends_with(dotted, '.' || domain))) > 0 AS listed
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
