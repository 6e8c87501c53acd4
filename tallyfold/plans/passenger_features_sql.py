"""DuckDB reference SQL for the passenger feature queries."""

from tallyfold.plans.shared_sql import IS_SCORABLE, TITLE, finite_or_null

_NUMERIC_COLUMNS = ("age", "parch", "sibsp", "fare")
_TRAINING_ROWS_SQL = (
    f"SELECT * FROM passengers WHERE survived IN (0, 1) AND {IS_SCORABLE}"
)


def _categories_by_frequency_sql(column: str, table: str) -> str:
    """Build SQL that lists a column's distinct non-null values, most frequent first."""
    counts = f"SELECT {column} AS v, count(*) AS n FROM {table} WHERE v IS NOT NULL GROUP BY v"
    return f"(SELECT coalesce(list(v ORDER BY n DESC, v), []) FROM ({counts}))"


def _standardize_sql(column: str, table: str) -> str:
    """Build SQL that imputes and standardizes ``column`` using statistics from ``table``."""
    mean = f"(SELECT avg({finite_or_null(column)}) FROM {table})"
    stddev = (
        f"(SELECT stddev_samp(coalesce({finite_or_null(column)}, {mean})) FROM {table})"
    )
    has_variance = f"(SELECT count(DISTINCT {finite_or_null(column)}) > 1 FROM {table})"
    z_score = f"({finite_or_null(column)} - {mean}) / {stddev}"
    return f"if({has_variance} AND abs({z_score}) >= 1e-9, {z_score}, 0)"


def _one_hot_sql(table: str) -> str:
    """Build SQL that one-hot encodes ``table`` using categories from the ``usable`` CTE."""
    return f"""
    SELECT *,
        [if(v = sex, 1, 0) FOR v IN sexes] AS sex_slots,
        [if(v = pclass, 1, 0) FOR v IN [0, 1, 2, 3]] AS pclass_slots,
        [if(v = embarked, 1, 0) FOR v IN ports] || [if(list_contains(ports, embarked), 0, 1)]
            AS embarked_slots
    FROM (
        SELECT *, {_categories_by_frequency_sql("sex", "usable")} AS sexes,
            {_categories_by_frequency_sql("embarked", "usable")} AS ports
        FROM {table}
    )
    WHERE {IS_SCORABLE} AND list_contains(sexes, sex)
    """


def _feature_vectors_sql(table: str) -> str:
    numerics = ", ".join(
        _standardize_sql(column, "usable") for column in _NUMERIC_COLUMNS
    )
    return f"""
    WITH usable AS ({_TRAINING_ROWS_SQL})
    SELECT passenger_id, (generate_subscripts(vector, 1) - 1)::INTEGER AS slot,
        unnest(vector) AS slot_value
    FROM (
        SELECT passenger_id,
            (sex_slots || pclass_slots || embarked_slots)::DOUBLE[] || [{numerics}] AS vector
        FROM ({_one_hot_sql(table)})
    )
    """


INDEX_CATEGORIES_SQL = f"""
SELECT passenger_id, (list_position(sexes, sex) - 1)::INTEGER AS sex_index,
    coalesce(list_position(ports, embarked) - 1, len(ports))::INTEGER AS embarked_index
FROM (
    SELECT *, {_categories_by_frequency_sql("sex", "passengers")} AS sexes,
        {_categories_by_frequency_sql("embarked", "passengers")} AS ports
    FROM new_passengers
)
WHERE list_contains(sexes, sex)
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH usable AS ({_TRAINING_ROWS_SQL})
SELECT passenger_id, column_name, (generate_subscripts(slots, 1) - 1)::INTEGER AS slot,
    unnest(slots) AS slot_value
FROM (
    SELECT passenger_id, unnest(['sex', 'pclass', 'embarked']) AS column_name,
        unnest([sex_slots, pclass_slots, embarked_slots]) AS slots
    FROM ({_one_hot_sql("usable")})
)
"""

IMPUTE_AGE_FARE_SQL = f"""
SELECT passenger_id,
    coalesce(known_age, avg(known_age) OVER ()) AS age_filled,
    coalesce(known_fare, avg(known_fare) OVER ()) AS fare_filled,
    known_age IS NULL AS age_missing, known_fare IS NULL AS fare_missing
FROM (SELECT *, {finite_or_null("age")} AS known_age, {finite_or_null("fare")} AS known_fare FROM passengers)
"""

IMPUTE_AGE_BY_GROUP_SQL = f"""
SELECT passenger_id, coalesce(known, avg(known) OVER alike, avg(known) OVER ()) AS age_filled,
    CASE WHEN known IS NOT NULL THEN 'own'
         WHEN count(known) OVER alike > 0 THEN 'group' ELSE 'overall' END AS filled_from
FROM (SELECT *, {finite_or_null("age")} AS known FROM passengers)
WINDOW alike AS (PARTITION BY pclass, sex)
"""

STANDARDIZE_NUMERICS_SQL = f"""
WITH complete AS (SELECT * FROM passengers WHERE sibsp IS NOT NULL AND parch IS NOT NULL)
SELECT passenger_id,
    {", ".join(f"{_standardize_sql(column, 'complete')} AS {column}_z" for column in _NUMERIC_COLUMNS)}
FROM complete
"""

PASSENGER_FEATURE_VECTORS_SQL = _feature_vectors_sql("usable")
RELOADED_FEATURE_VECTORS_SQL = _feature_vectors_sql("new_passengers")

EXTRACT_PASSENGER_TITLES_SQL = f"""
SELECT *, if(title IS NULL, NULL, count(*) OVER (PARTITION BY title)) AS title_count
FROM (SELECT passenger_id, {TITLE} AS title FROM passengers)
"""
