"""DuckDB reference SQL for scoring with the saved model."""

from tallyfold.plans.passenger_files_sql import INGEST_PASSENGER_CSV_SQL
from tallyfold.plans.shared_sql import IS_SCORABLE, finite_or_null


def _margins_sql(table: str, keys: str) -> str:
    """Build SQL that returns the key columns and ``margin`` for each scorable passenger."""
    return f"""
    WITH inputs AS (
        SELECT {keys},
            unnest([
                'intercept', 'sex=' || sex, 'pclass=' || pclass,
                if(port IN (SELECT term FROM saved_model), port, 'embarked_other'),
                'age', 'parch', 'sibsp', 'fare'
            ]) AS term,
            unnest([1, 1, 1, 1, {finite_or_null("age")}, parch, sibsp, {finite_or_null("fare")}]) AS x
        FROM (SELECT *, 'embarked=' || embarked AS port FROM {table} WHERE {IS_SCORABLE})
    ), terms AS (
        SELECT *, regexp_matches(term, '^((sex|pclass|embarked)=|embarked_other$)') AS is_indicator
        FROM saved_model WHERE spread <> 0
    )
    SELECT {keys},
        coalesce(sum(weight * if(is_indicator, x, x - center) / spread), 0)
            - (SELECT coalesce(sum(weight * center / spread), 0) FROM terms WHERE is_indicator)
            AS margin
    FROM inputs LEFT JOIN terms USING (term) GROUP BY {keys}
    """


PREDICT_WITH_SAVED_MODEL_SQL = f"""
SELECT *, 1 / (1 + exp(-margin)) AS probability, if(margin > 0, 1, 0) AS survived
FROM ({_margins_sql("new_passengers", "passenger_id")})
"""

BACKTEST_MODEL_ON_RAW_FILES_SQL = f"""
WITH accepted AS ({INGEST_PASSENGER_CSV_SQL}), judged AS (
    SELECT file_name, passenger_id, survived, margin, round(margin, 9) AS score,
        coalesce(margin IS NOT NULL AND survived IN (0, 1), false) AS graded
    FROM passenger_csv LEFT JOIN accepted USING (file_name, line_no)
        LEFT JOIN ({_margins_sql("accepted", "file_name, line_no")}) USING (file_name, line_no)
    WHERE line_no <> 1
), ranked AS (
    SELECT *, graded AND survived = 1 AS hit, graded AND survived = 0 AS miss,
        (rank() OVER whole + count(*) OVER whole) / 2 AS overall_rank,
        (rank() OVER own + count(*) OVER own) / 2 AS file_rank
    FROM judged
    WINDOW whole AS (PARTITION BY graded ORDER BY score),
        own AS (PARTITION BY graded, file_name ORDER BY score)
)
SELECT file_name, count(*) AS record_lines, count(*) - count(passenger_id) AS rejected_lines,
    count(passenger_id) - count(margin) AS unscorable_rows,
    count(margin) FILTER (NOT graded) AS unlabelled_rows, count(*) FILTER (graded) AS graded_rows,
    avg(((margin > 0) = hit)::INTEGER) FILTER (graded) AS accuracy,
    (
        if(grouping(file_name) = 1, avg(overall_rank) FILTER (hit), avg(file_rank) FILTER (hit))
        - (count(*) FILTER (hit) + 1) / 2
    ) / nullif(count(*) FILTER (miss), 0) AS auc
FROM ranked GROUP BY ROLLUP (file_name)
"""
