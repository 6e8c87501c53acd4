"""DuckDB reference SQL for the revision queries."""

from tallyfold.plans.shared_sql import LATEST_REVISIONS, power_counts_sql

UPSERT_POWER_REVISIONS_SQL = f"""
SELECT power_id, classname, power_name, level_raw, description_raw, revision_id
FROM ({LATEST_REVISIONS}) WHERE NOT withdrawn
UNION ALL
SELECT *, NULL FROM powers WHERE power_id NOT IN (SELECT power_id FROM power_revisions)
"""

REFRESH_KEYWORD_COUNTS_SQL = f"""
WITH merged AS ({UPSERT_POWER_REVISIONS_SQL})
SELECT classname, level, keyword, is_total,
    sum(if(is_new, 0, occurrences))::BIGINT AS old_count,
    sum(if(is_new, occurrences, 0))::BIGINT AS new_count
FROM (
    SELECT *, false AS is_new FROM ({power_counts_sql("powers")})
    UNION ALL
    SELECT *, true FROM ({power_counts_sql("merged")})
)
GROUP BY ALL HAVING old_count <> new_count
"""
