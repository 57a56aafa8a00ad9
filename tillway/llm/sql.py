"""DuckDB reference SQL for the exact corpus queries, used by the tests to verify their results."""

import string

_WHITESPACE = r"\x20\x09-\x0D"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words(expr: str) -> str:
    return f"regexp_extract_all(coalesce({expr}, ''), '[^{_WHITESPACE}]+')"


JACCARD_CLASSES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_words(_ascii_lower("text"))} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n : n + 4], ' ')
                                  FOR n IN generate_series(1, greatest(len(words) - 4, 1))
                                  IF len(words) > 0]) AS shingles
    FROM split),
cells AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM cells a JOIN cells b ON a.shingle = b.shingle AND a.doc_id < b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there
    FROM reached JOIN (FROM links UNION ALL SELECT there, here FROM links) ON other = here)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
USING (doc_id)"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH split AS (SELECT doc_id, {_words("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed),
judged AS (
    SELECT *, place + 19 <= n_words
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

_LINE_KEY = _ascii_lower(
    f"regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"
)

COMMON_LINE_REMOVAL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, {_LINE_KEY} AS line_key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id"""
