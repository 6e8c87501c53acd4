"""DuckDB reference SQL for the file-based keyword queries."""

from tallyfold.plans.count_reports_sql import IMPLEMENT_RATE, RANGE_MIX, RANKING
from tallyfold.plans.shared_sql import (
    STAT_BLOCK_TEXT,
    LEVEL,
    LINE_COUNTS,
    PARSED_COUNTS,
    WHITESPACE_PATTERN,
    decoded,
)

DUMP_KEYWORD_LINES_SQL = f"""
SELECT power_id,
    regexp_replace(classname, '{WHITESPACE_PATTERN}', '_', 'g') || '_' || level || ' '
        || regexp_replace(regexp_replace(terms, '^ ', ''), '{WHITESPACE_PATTERN}+', ' ', 'g') AS line_text
FROM (
    SELECT *, {LEVEL} AS level, coalesce(replace(lower({STAT_BLOCK_TEXT}), ',', ''), '') AS terms FROM powers
)
WHERE classname IS NOT NULL AND level IS NOT NULL
"""

COUNT_KEYWORD_LINES_SQL = LINE_COUNTS

KEYWORD_REPORTS_END_TO_END_SQL = f"""
WITH keyword_lines AS ({DUMP_KEYWORD_LINES_SQL}),
    counts AS (SELECT *, {decoded("class_level")} FROM ({LINE_COUNTS}))
SELECT 'ranking' AS report, classname, power_source AS detail, attack_powers AS amount,
    NULL::DOUBLE AS pct
FROM ({RANKING})
UNION ALL SELECT 'range_mix', classname, keyword, occurrences, pct FROM ({RANGE_MIX})
UNION ALL SELECT 'implement_rate', classname, level::TEXT, implement_count, pct
FROM ({IMPLEMENT_RATE})
"""

MERGE_COUNT_FILES_SQL = f"""
SELECT *, stored_count + added_count AS occurrences
FROM (
    SELECT class_level, keyword,
        coalesce(earlier.amount, 0) AS stored_count, coalesce(added.occurrences, 0) AS added_count
    FROM (
        SELECT class_level, keyword, sum(occurrences)::BIGINT AS amount
        FROM ({PARSED_COUNTS}) GROUP BY ALL
    ) AS earlier
    FULL JOIN ({LINE_COUNTS}) AS added USING (class_level, keyword)
)
"""

IMPORT_CATALOGUE_DATABASE_SQL = """
SELECT 'power_id' AS column_name, 1 AS column_no, 'bigint' AS data_type, false AS is_nullable,
    count(*) AS total_rows, count(*) - count(power_id) AS null_rows,
    count(DISTINCT power_id) AS distinct_values, NULL::BIGINT AS text_bytes
FROM powers
""" + "".join(
    f"""
    UNION ALL
    SELECT '{name}', {position}, 'string', true, count(*), count(*) - count({name}),
        count(DISTINCT {name}), coalesce(sum(strlen({name})), 0)::BIGINT
    FROM powers
    """
    for position, name in enumerate(
        ("classname", "power_name", "level_raw", "description_raw"), 2
    )
)
