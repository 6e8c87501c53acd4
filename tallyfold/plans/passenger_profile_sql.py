"""DuckDB reference SQL for the passenger profiling queries."""

from tallyfold.plans.shared_sql import TITLE, finite_or_null
from tallyfold.sources.tables import SCHEMAS

_COLUMNS = [column.split() for column in SCHEMAS["passengers"].split(",")]

_FEATURES = {
    **{name: finite_or_null(name) for name in ("age", "parch", "sibsp", "fare")},
    **{
        f"{column}={value}": f"if({column}::TEXT = '{value}', 1, 0)"
        for column, values in (
            ("sex", ("male", "female")),
            ("pclass", "123"),
            ("embarked", "CQS"),
        )
        for value in values
    },
}

PASSENGER_PREVIEW_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 10"

PASSENGERS_MISSING_PORT_SQL = """
SELECT passenger_id, full_name FROM passengers WHERE embarked IS NULL
"""

PASSENGER_NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS total_rows, count(*) - count({name}) AS null_rows, count({name}) AS filled_rows,
        count(*) FILTER ({f"isnan({name})" if data_type == "double" else "false"}) AS nan_rows
    FROM passengers
    """ for position, (name, data_type) in enumerate(_COLUMNS, 1))

PASSENGER_VALUE_COUNTS_SQL = """
SELECT column_name, category, count(*) AS passenger_count
FROM (
    SELECT unnest(['sex', 'pclass', 'embarked']) AS column_name,
        unnest([sex, pclass::TEXT, embarked]) AS category
    FROM passengers
)
GROUP BY ALL
"""

SURVIVAL_RATE_BY_GROUP_SQL = f"""
SELECT sex, pclass, embarked, count(*) AS passenger_count,
    count(*) FILTER (survived = 1) AS survivor_count, avg(survived) AS survival_rate,
    avg({finite_or_null("age")}) AS mean_age, avg({finite_or_null("fare")}) AS mean_fare
FROM passengers WHERE survived IN (0, 1) GROUP BY sex, pclass, embarked
"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT {TITLE} AS title, count(*) AS passenger_count, avg(survived) AS survival_rate,
    avg({finite_or_null("age")}) AS mean_age
FROM passengers WHERE survived IN (0, 1) GROUP BY title
"""

VALIDATE_SCORING_INPUT_SQL = f"""
SELECT passenger_id, problem,
    problem IN ('bad_sex', 'bad_pclass', 'missing_sibsp', 'missing_parch') AS blocking
FROM (
    SELECT passenger_id, unnest([
        if(sex IN ('male', 'female'), NULL, 'bad_sex'),
        if(pclass BETWEEN 1 AND 3, NULL, 'bad_pclass'),
        if(sibsp IS NULL, 'missing_sibsp', NULL),
        if(parch IS NULL, 'missing_parch', NULL),
        if({finite_or_null("age")} IS NULL, 'missing_age', NULL),
        if({finite_or_null("fare")} IS NULL, 'missing_fare', NULL),
        if(embarked IS NULL, 'missing_port', if(known, NULL, 'unseen_port'))
    ]) AS problem
    FROM (SELECT *, embarked IN (SELECT embarked FROM passengers) AS known FROM new_passengers)
)
WHERE problem IS NOT NULL
"""

SCORING_FEATURE_DRIFT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, *, (new_mean - train_mean) / nullif(train_sd, 0) AS shift
    FROM (
        SELECT avg({expr}) AS train_mean, stddev_samp({expr}) AS train_sd,
            (SELECT avg({expr}) FROM new_passengers) AS new_mean
        FROM passengers
    )
    """ for name, expr in _FEATURES.items())
