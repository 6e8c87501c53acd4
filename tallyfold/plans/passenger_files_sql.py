"""DuckDB reference SQL for the passenger CSV queries."""

from tallyfold.plans.shared_sql import finite_or_null

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

_SPLIT_LINES_SQL = f"""
SELECT file_name, line_no,
    list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    ) AS f
FROM passenger_csv WHERE regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN}){{12}}')
"""

INGEST_PASSENGER_CSV_SQL = f"""
SELECT * EXCLUDE (f)
FROM (
    SELECT file_name, line_no, f,
        TRY_CAST(f[1] AS BIGINT) AS passenger_id, TRY_CAST(f[2] AS INTEGER) AS survived,
        TRY_CAST(f[3] AS INTEGER) AS pclass, f[4] AS full_name, f[5] AS sex,
        TRY_CAST(f[6] AS DOUBLE) AS age, TRY_CAST(f[7] AS INTEGER) AS sibsp,
        TRY_CAST(f[8] AS INTEGER) AS parch, f[9] AS ticket, TRY_CAST(f[10] AS DOUBLE) AS fare,
        f[11] AS cabin, f[12] AS embarked
    FROM ({_SPLIT_LINES_SQL}) WHERE line_no <> 1
)
WHERE passenger_id IS NOT NULL
    AND list_count([survived, pclass, sibsp, parch]) = list_count([f[2], f[3], f[7], f[8]])
    AND [v FOR v IN [f[1], f[2], f[3], f[7], f[8]] IF NOT regexp_full_match(v, {_INTEGER_PATTERN})] = []
    AND [v FOR v IN [f[6], f[10]] IF NOT regexp_full_match(v, {_DECIMAL_PATTERN})] = []
"""

INFER_CSV_SCHEMAS_SQL = f"""
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(f, 1)::INTEGER AS column_no, unnest(f) AS cell
    FROM ({_SPLIT_LINES_SQL})
), judged AS (
    SELECT *, if(line_no = 1, NULL, cell) AS v, regexp_full_match(v, {_INTEGER_PATTERN}) AS whole
    FROM cells
)
SELECT file_name, column_no, max(cell) FILTER (line_no = 1) AS column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(v AS INTEGER)) FILTER (whole) THEN 'int'
        WHEN count(TRY_CAST(v AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(v, {_DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string' END AS data_type,
    count(v) AS filled_rows,
    count(*) - count(v) - 1 AS null_rows
FROM judged GROUP BY file_name, column_no HAVING bool_or(line_no = 1)
"""

EXPORT_PASSENGERS_CSV_SQL = f"""
SELECT passenger_id, survived, pclass, nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
    {finite_or_null("age")} AS age, sibsp, parch, nullif(ticket, '') AS ticket, {finite_or_null("fare")} AS fare,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
FROM passengers
"""
