"""DuckDB reference SQL for the queries on the powers table."""

from tallyfold.plans.shared_sql import (
    STAT_BLOCK_TEXT,
    IS_ATTACK,
    KEYWORDS,
    LEVEL,
    RANGE_KEYWORDS,
    WHITESPACE_PATTERN,
    STAT_PARAGRAPHS,
    decoded,
    extract_elements,
    power_counts_sql,
    normalize_whitespace,
    extract_text,
    words,
)

_POWERS_WITH_LEVEL_SQL = (
    f"SELECT * FROM (SELECT *, {LEVEL} AS level FROM powers) WHERE level IS NOT NULL"
)

_PARAGRAPHS_SQL = f"""
SELECT power_id, classname, level, paragraph_no::INTEGER AS paragraph_no,
    {normalize_whitespace(extract_text("markup"))} AS paragraph
FROM (
    SELECT *, unnest(found) AS markup, generate_subscripts(found, 1) - 1 AS paragraph_no
    FROM (SELECT power_id, classname, {LEVEL} AS level, {STAT_PARAGRAPHS} AS found FROM powers)
)
"""

QUERY_CLASS_POWERS_SQL = """
SELECT classname, power_name, level_raw FROM powers WHERE classname = 'Fighter'
"""

EXTRACT_POWER_KEYWORDS_SQL = f"""
SELECT power_id, classname, level, {KEYWORDS} AS keywords FROM ({_POWERS_WITH_LEVEL_SQL})
"""

POWER_KEYWORD_COUNTS_SQL = power_counts_sql("powers")

POWER_VALIDATION_SUMMARY_SQL = f"""
SELECT *, 100.0 * power_count / (SELECT count(*) FROM powers) AS pct
FROM (
    SELECT
        CASE WHEN {LEVEL} IS NOT NULL THEN 'valid'
             WHEN regexp_full_match(coalesce(level_raw, ''), '{WHITESPACE_PATTERN}*') THEN 'missing'
             ELSE 'garbage' END AS level_status,
        classname IS NOT NULL AS has_class,
        {STAT_BLOCK_TEXT} IS NOT NULL AS has_block,
        count(*) AS power_count
    FROM powers GROUP BY ALL
)
"""

STRIP_DESCRIPTION_MARKUP_SQL = """
SELECT power_id,
    regexp_replace(
        regexp_replace(description_raw, '(?i)<br */?>', ' ', 'g'), '<b>|</b>|<i>|</i>', '', 'g'
    ) AS cleaned
FROM powers
"""

POWER_STAT_PARAGRAPHS_SQL = f"""
SELECT power_id, paragraph_no,
    CASE WHEN colon > 0 THEN trim(left(paragraph, colon - 1), ' ') END AS stat_label,
    trim(substr(paragraph, colon + 1), ' ') AS stat_text
FROM (SELECT *, instr(paragraph, ':') AS colon FROM ({_PARAGRAPHS_SQL}))
"""

CLASS_KEY_AUDIT_SQL = f"""
SELECT *, decoded_class = classname AND decoded_level = level AS intact
FROM (
    SELECT *, {decoded("class_level", "decoded_class", "decoded_level")}
    FROM (
        SELECT classname, level, count(*) AS power_count,
            regexp_replace(classname, '{WHITESPACE_PATTERN}', '_', 'g') || '_' || level AS class_level
        FROM ({_POWERS_WITH_LEVEL_SQL}) WHERE classname IS NOT NULL GROUP BY classname, level
    )
)
"""

IMPLEMENT_WEAPON_RATIO_SQL = f"""
SELECT *, implement_powers / nullif(weapon_powers, 0) AS ratio
FROM (
    SELECT classname, level, count(*) AS power_count,
        count(*) FILTER (list_contains(words, 'implement')) AS implement_powers,
        count(*) FILTER (list_contains(words, 'weapon')) AS weapon_powers
    FROM (SELECT *, {words(STAT_BLOCK_TEXT)} AS words FROM ({_POWERS_WITH_LEVEL_SQL}) WHERE {IS_ATTACK})
    GROUP BY ALL
)
"""

SECONDARY_ATTACK_MIX_SQL = f"""
SELECT classname, keyword,
    count(*) FILTER (paragraph_no = 0) AS own_count,
    count(*) FILTER (paragraph_no > 0) AS granted_count,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY classname) AS pct
FROM (
    SELECT classname, paragraph_no, unnest({words("paragraph")}) AS keyword
    FROM ({_PARAGRAPHS_SQL})
    WHERE {IS_ATTACK} AND (paragraph_no = 0 OR NOT contains(paragraph, ':'))
)
WHERE keyword IN {RANGE_KEYWORDS}
GROUP BY classname, keyword
"""

POWERS_PER_SOURCEBOOK_SQL = f"""
WITH notes AS (
    SELECT power_id, classname, {extract_elements("description_raw", "p", "publishedIn")}[1] AS note
    FROM powers
), links AS (
    SELECT *, unnest(regexp_extract_all(note, '(?is)<a(?: [^>]*)?>(.*?)(?:</a>|$)', 1)) AS link
    FROM notes
), books AS (
    SELECT DISTINCT power_id, classname, {normalize_whitespace(extract_text("link"))} AS book FROM links
)
SELECT book, power_source, count(*) AS power_count, count(DISTINCT classname) AS class_count,
    count(*) / count(DISTINCT classname) AS powers_per_class
FROM books JOIN class_sources USING (classname)
WHERE book <> ''
GROUP BY book, power_source
"""
