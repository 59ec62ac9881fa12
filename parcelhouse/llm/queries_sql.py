"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_rows_sql(words_expr: str) -> str:
    return f"""split AS (SELECT doc_id, {words_expr} AS words FROM documents),
    word_rows AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _ngram_sql(width: int) -> str:
    return f"list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)"


def _is_covered_sql(match_condition: str, width: int) -> str:
    return f"bool_or({match_condition}) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING)"


SITE_LINE_DEDUP = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
contents AS (SELECT *, trim(replace(line, chr(13), ''), ' ') AS content FROM lines),
distinct_pages AS (
    SELECT DISTINCT source, list_sort(list(DISTINCT content)) AS page FROM contents WHERE content <> ''
    GROUP BY source, doc_id),
counted AS (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM distinct_pages),
boilerplate AS (
    SELECT source, content, true AS goes FROM (SELECT source, total, unnest(page) AS content FROM counted)
    GROUP BY source, content, total HAVING count(*) >= 5 AND 50 * count(*) > total),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS kept_text
    FROM contents LEFT JOIN boilerplate USING (source, content) GROUP BY doc_id)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, kept_text
FROM documents LEFT JOIN cleaned USING (doc_id)"""

SUBSTRING_DEDUP = f"""
WITH {_word_rows_sql(_WORDS_SQL)},
windows AS (SELECT *, {_ngram_sql(13)} AS gram FROM word_rows),
judged AS (SELECT *, len(gram) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY gram) AS is_late FROM windows),
marked AS (SELECT doc_id, place, word, {_is_covered_sql("is_late", 13)} AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

BENCHMARK_DECONTAMINATION = f"""
WITH {_word_rows_sql(_NORMALIZED_WORDS_SQL)},
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, words[place : place + 9] AS gram
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)),
windows AS (SELECT doc_id, place, {_ngram_sql(10)} AS ahead FROM word_rows),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(gram)) FROM item_windows)) AS width FROM windows)
    JOIN item_windows ON gram = ahead[:width] AND len(gram) = width)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

QUALITY_COUNTS = rf"""
WITH {_word_rows_sql(_WORDS_SQL)},
windows AS (SELECT *, {_ngram_sql(3)} AS gram FROM word_rows),
judged AS (SELECT *, count(*) OVER (PARTITION BY doc_id, gram) > 1 AS is_repeated FROM windows),
marked AS (SELECT doc_id, word, {_is_covered_sql("is_repeated", 3)} AS repeats FROM judged),
shapes AS (
    SELECT doc_id, length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM documents)
SELECT doc_id, count(word) AS n_words, CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS word_chars, n_symbols,
    n_dup_lines, count(*) FILTER (repeats) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM shapes LEFT JOIN marked USING (doc_id) GROUP BY doc_id, n_symbols, n_dup_lines"""
