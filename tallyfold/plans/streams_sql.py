"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from tallyfold.plans.shared_sql import (
    KEYWORDS,
    LABELLED_SCORES,
    LATEST_REVISIONS,
    LEVEL,
    LINE_COUNTS,
    LINE_RECORDS,
    RANGE_KEYWORDS,
)
from tallyfold.plans.survival_models_sql import PREDICT_WITH_SAVED_MODEL_SQL

STREAM_KEYWORD_COUNTS_SQL = LINE_COUNTS

STREAM_LATEST_POWER_KEYWORDS_SQL = f"""
SELECT power_id, revision_id, classname, {LEVEL} AS level, {KEYWORDS} AS keywords
FROM ({LATEST_REVISIONS}) WHERE NOT withdrawn AND {LEVEL} IS NOT NULL
"""

STREAM_DAILY_RANGE_MIX_SQL = f"""
SELECT dump_day, keyword, count(*) AS occurrences,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dump_day) AS pct
FROM (
    SELECT make_timestamp(epoch_us(dumped_at))::DATE AS dump_day, unnest(words) AS keyword
    FROM ({LINE_RECORDS})
)
WHERE keyword IN {RANGE_KEYWORDS}
GROUP BY dump_day, keyword
"""

STREAM_PREDICT_SURVIVAL_SQL = f"""
SELECT passenger_id, probability, survived FROM ({PREDICT_WITH_SAVED_MODEL_SQL})
"""

STREAM_MODEL_ACCURACY_SQL = f"""
SELECT *, correct_count / passenger_count AS accuracy
FROM (
    SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
        count(*) AS passenger_count,
        count(*) FILTER (if(score > 0.5, 1, 0) = survived) AS correct_count
    FROM ({LABELLED_SCORES}) GROUP BY ALL
)
"""
