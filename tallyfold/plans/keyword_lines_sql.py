"""DuckDB reference SQL for the keyword line queries."""

from tallyfold.plans.shared_sql import LINE_RECORDS

FREQUENT_KEYWORD_SETS_SQL = f"""
WITH RECURSIVE records AS ({LINE_RECORDS}),
held AS (SELECT file_name, line_no, unnest(list_distinct(words)) AS word FROM records),
common AS (
    SELECT * FROM held
    QUALIFY 20 * count(*) OVER (PARTITION BY word) >= (SELECT count(*) FROM records)
),
grown AS (
    SELECT file_name, line_no, word AS keywords, word AS last_word, 1 AS set_size FROM common
    UNION ALL
    SELECT file_name, line_no, keywords || ' ' || word, word, set_size + 1
    FROM grown JOIN common USING (file_name, line_no)
    WHERE word > last_word
    QUALIFY 20 * count(*) OVER (PARTITION BY keywords, word) >= (SELECT count(*) FROM records)
)
SELECT keywords, set_size, count(*) AS line_count FROM grown GROUP BY ALL
"""

KEYWORD_RULES_SQL = f"""
WITH sets AS ({FREQUENT_KEYWORD_SETS_SQL}),
splits AS (
    SELECT implied_keyword, line_count AS both_lines,
        array_to_string([w FOR w IN members IF w <> implied_keyword], ' ') AS keywords
    FROM (
        SELECT line_count, members, unnest(members) AS implied_keyword
        FROM (SELECT line_count, string_split(keywords, ' ') AS members FROM sets)
    )
)
SELECT splits.keywords, implied_keyword, both_lines / given.line_count AS confidence,
    confidence * (SELECT count(*) FROM ({LINE_RECORDS})) / implied.line_count AS lift
FROM splits
JOIN sets AS given ON given.keywords = splits.keywords
JOIN sets AS implied ON implied.keywords = implied_keyword
WHERE 5 * both_lines >= 4 * given.line_count
"""

KEYWORD_PAIR_LIFT_SQL = f"""
WITH records AS ({LINE_RECORDS}),
held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT file_name, line_no, unnest(list_distinct(words)) AS word FROM records)
)
SELECT a.word AS keyword_a, b.word AS keyword_b, count(*) AS pair_lines,
    count(*) * (SELECT count(*) FROM records) / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b USING (file_name, line_no)
WHERE a.word < b.word
GROUP BY a.word, b.word, a.holders, b.holders
"""

KEYWORD_RATE_BY_SOURCE_SQL = f"""
SELECT power_source, keyword, count(*) AS line_count, source_lines,
    100.0 * count(*) / source_lines AS pct
FROM (
    SELECT power_source, source_lines, unnest(list_distinct(words)) AS keyword
    FROM (
        SELECT *, count(*) OVER (PARTITION BY power_source) AS source_lines
        FROM ({LINE_RECORDS}) LEFT JOIN class_sources USING (classname)
    )
)
GROUP BY power_source, keyword, source_lines
"""

NEAREST_LISTED_CLASSES_SQL = f"""
WITH vectors AS (
    SELECT classname, power_source, keyword, count(*) AS weight,
        sqrt(sum(count(*) * count(*)) OVER (PARTITION BY classname)) AS length
    FROM (SELECT classname, unnest(words) AS keyword FROM ({LINE_RECORDS}))
    LEFT JOIN class_sources USING (classname)
    GROUP BY classname, power_source, keyword
), compared AS (
    SELECT other.classname, listed.classname AS listed_class, listed.power_source,
        sum(other.weight * listed.weight) / any_value(other.length * listed.length) AS similarity
    FROM vectors AS other JOIN vectors AS listed USING (keyword)
    WHERE other.power_source IS NULL AND listed.power_source IS NOT NULL
    GROUP BY ALL
)
SELECT classname,
    row_number() OVER (
        PARTITION BY classname ORDER BY round(similarity, 9) DESC, listed_class
    )::INTEGER AS place,
    listed_class, power_source, similarity
FROM compared QUALIFY place <= 3
"""
