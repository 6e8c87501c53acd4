"""DuckDB reference SQL for the count file queries."""

from tallyfold.plans.shared_sql import (
    COUNT_LINE_PATTERN,
    IS_ATTACK,
    PARSED_COUNTS,
    RANGE_KEYWORDS,
)

# These three report queries expect a ``counts`` table with decoded keys.
RANKING = f"""
SELECT classname, power_source, attack_powers,
    row_number() OVER (ORDER BY attack_powers DESC, classname)::INTEGER AS place
FROM (
    SELECT classname, sum(occurrences)::BIGINT AS attack_powers FROM counts
    WHERE {IS_ATTACK} AND keyword = 'total' AND classname IN
        ('Fighter', 'Cleric', 'Rogue', 'Wizard', 'Ranger', 'Paladin', 'Warlock', 'Warlord')
    GROUP BY classname
) LEFT JOIN class_sources USING (classname)
"""

RANGE_MIX = f"""
SELECT classname, keyword, amount AS occurrences,
    100.0 * amount / nullif(sum(amount) OVER (PARTITION BY classname), 0) AS pct
FROM (
    SELECT classname, keyword, sum(occurrences)::BIGINT AS amount FROM counts
    WHERE {IS_ATTACK} AND keyword IN {RANGE_KEYWORDS}
        AND classname IN ('Fighter', 'Warden', 'Swordmage', 'Battlemind', 'Paladin')
    GROUP BY ALL
)
"""

IMPLEMENT_RATE = f"""
SELECT *, 100.0 * implement_count / nullif(total_count, 0) AS pct
FROM (
    SELECT classname, level,
        sum(if(keyword = 'implement', occurrences, 0))::BIGINT AS implement_count,
        sum(if(keyword = 'total', occurrences, 0))::BIGINT AS total_count
    FROM counts
    WHERE {IS_ATTACK} AND keyword IN ('implement', 'total')
        AND classname IN ('Swordmage', 'Avenger', 'Bard', 'Paladin', 'Druid')
    GROUP BY ALL
)
"""

LOAD_COUNT_FILES_SQL = PARSED_COUNTS
CLASS_POWER_RANKING_SQL = f"WITH counts AS ({PARSED_COUNTS}) {RANKING}"
DEFENDER_RANGE_MIX_SQL = f"WITH counts AS ({PARSED_COUNTS}) {RANGE_MIX}"
IMPLEMENT_RATE_BY_LEVEL_SQL = f"WITH counts AS ({PARSED_COUNTS}) {IMPLEMENT_RATE}"

COUNT_FILE_HEALTH_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (malformed) AS malformed_lines,
    min(line_no) FILTER (malformed) AS first_malformed, 100 * avg(malformed::INTEGER) AS pct
FROM (SELECT *, regexp_matches(line_text, {COUNT_LINE_PATTERN}) IS NOT TRUE AS malformed FROM count_lines)
GROUP BY file_name
"""

ATTACK_KEYWORD_TOTALS_SQL = f"""
SELECT classname, keyword, sum(occurrences)::BIGINT AS occurrences
FROM ({PARSED_COUNTS}) WHERE {IS_ATTACK} GROUP BY classname, keyword
"""

CLASS_LEVEL_KEYWORD_PIVOT_SQL = f"""
SELECT classname, level, coalesce(COLUMNS(* EXCLUDE (classname, level)), 0)
FROM (
    PIVOT (
        SELECT * FROM ({PARSED_COUNTS})
        WHERE keyword IN ('total', 'implement', 'weapon') OR keyword IN {RANGE_KEYWORDS}
    )
    ON keyword IN ('total', 'implement', 'weapon', 'melee', 'ranged', 'burst', 'blast', 'personal')
    USING avg(occurrences) GROUP BY classname, level
)
"""

TOP_KEYWORDS_PER_CLASS_SQL = f"""
SELECT classname,
    row_number() OVER (PARTITION BY classname ORDER BY occurrences DESC, keyword)::INTEGER AS place,
    keyword, occurrences
FROM ({ATTACK_KEYWORD_TOTALS_SQL})
WHERE keyword NOT IN ('total', '')
QUALIFY place <= 10
"""

CLASS_KEYWORD_CONTRAST_SQL = f"""
WITH totals AS (
    SELECT classname, power_source, keyword, sum(occurrences)::BIGINT AS amount
    FROM ({PARSED_COUNTS}) JOIN class_sources USING (classname) WHERE {IS_ATTACK} GROUP BY ALL
), sizes AS (
    SELECT classname, power_source, amount / sum(amount) OVER (PARTITION BY power_source) AS part
    FROM totals WHERE keyword = 'total' AND amount > 0
)
SELECT *, occurrences / expected AS ratio
FROM (
    SELECT s.classname, keyword, power_source,
        sum(if(t.classname = s.classname, amount, 0))::BIGINT AS occurrences,
        sum(if(t.classname = s.classname, 0, amount))::BIGINT AS peer_occurrences,
        sum(amount) * any_value(part) AS expected
    FROM sizes s JOIN totals t USING (power_source)
    WHERE keyword NOT IN ('total', '') AND t.classname IN (SELECT classname FROM sizes)
    GROUP BY ALL HAVING sum(amount) > 0
)
"""
