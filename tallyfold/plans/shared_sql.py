"""DuckDB SQL fragments shared by several queries.

SQL has no HTML parser, so these fragments parse HTML with regular expressions. They assume that a
stat paragraph ends at the next ``</p>`` or ``</div>`` and that only the entities below occur.
"""

# Maps HTML entities to code points. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": 160,
    "&copy;": 169,
    "&middot;": 183,
    "&icirc;": 238,
    "&#10022;": 10022,
    "&quot;": 34,
    "&#x27;": 39,
    "&lt;": 60,
    "&gt;": 62,
    "&amp;": 38,
}

WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"
IS_ATTACK = "level NOT IN (2, 6, 10, 12, 16, 20, 22, 26, 30)"
RANGE_KEYWORDS = "('melee', 'ranged', 'burst', 'blast', 'personal')"
KEY = "'([A-Za-z''_-]+?)_([0-9]+)'"
COUNT_LINE_PATTERN = "'^''(.*?)'', *''(.*)'', *([0-9]{1,12})$'"
LEVEL = f"TRY_CAST(regexp_extract(level_raw, '^{WHITESPACE_PATTERN}*([+-]?[0-9]+){WHITESPACE_PATTERN}*$', 1) AS INTEGER)"
TITLE = rf"nullif(lower(regexp_extract(full_name, '^[^,]*,{WHITESPACE_PATTERN}*([^.]*?){WHITESPACE_PATTERN}*\.', 1)), '')"
IS_SCORABLE = (
    "sex IN ('male', 'female') AND pclass BETWEEN 1 AND 3 "
    "AND sibsp IS NOT NULL AND parch IS NOT NULL"
)


def finite_or_null(expr: str) -> str:
    """Build SQL that casts to double and replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def normalize_whitespace(text: str) -> str:
    """Build SQL that collapses whitespace to single spaces and trims the result."""
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def words(text: str) -> str:
    """Build SQL that tokenizes text into a list of lowercase words with commas removed."""
    tokens = f"regexp_split_to_array(replace(lower({text}), ',', ''), '{WHITESPACE_PATTERN}')"
    return f"list_filter({tokens}, lambda w: w <> '')"


def strip_non_content_html(html: str) -> str:
    """Build SQL that strips comments, scripts and styles from HTML."""
    pattern = "(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>"
    return f"regexp_replace({html}, '{pattern}', '', 'g')"


def extract_elements(html: str, tag: str, css_class: str) -> str:
    """Build SQL that lists the inner HTML of each ``tag`` element with the given CSS class."""
    class_pattern = (
        rf"""(?:["''](?:[^"'']* )?{css_class}(?: [^"'']*)?["'']|{css_class})"""
    )
    start_tag = rf"<(?i:{tag}) (?:[^>]* )?(?i:class)={class_pattern}(?: [^>]*)?>"
    return f"regexp_extract_all({strip_non_content_html(html)}, '(?s){start_tag}(.*?)(?i:</{tag}>|</div>|$)', 1)"


def extract_text(html: str) -> str:
    """Build SQL that strips HTML tags and decodes entities."""
    text = f"regexp_replace(regexp_replace({html}, '(?i)<br */?>', ' ', 'g'), '<[^>]*>', '', 'g')"
    for entity, code_point in HTML_ENTITIES.items():
        text = f"replace({text}, '{entity}', chr({code_point}))"
    return text


def decoded(
    key: str, class_alias: str = "classname", level_alias: str = "level"
) -> str:
    """Build two SELECT expressions that parse a key into its class name and level."""
    level_expr = f"TRY_CAST(regexp_extract({key}, {KEY}, 2) AS INTEGER)"
    class_expr = f"if({level_expr} IS NULL, 'dunno', replace(regexp_extract({key}, {KEY}, 1), '_', ' '))"
    return f"{class_expr} AS {class_alias}, coalesce({level_expr}, -1) AS {level_alias}"


STAT_PARAGRAPHS = extract_elements("description_raw", "p", "powerstat")
STAT_BLOCK_TEXT = extract_text(f"{STAT_PARAGRAPHS}[1]")
KEYWORDS = normalize_whitespace(f"replace(lower({STAT_BLOCK_TEXT}), ',', '')")


def keyword_counts(records_sql: str, keys: str) -> str:
    """Build SQL that counts records and words per group from a query with a ``words`` list."""
    return f"""
    SELECT {keys}, 'total' AS keyword, true AS is_total, count(*) AS occurrences
    FROM ({records_sql}) GROUP BY {keys}
    UNION ALL
    SELECT {keys}, keyword, false, count(*)
    FROM (SELECT {keys}, unnest(words) AS keyword FROM ({records_sql})) GROUP BY {keys}, keyword
    """


def power_counts_sql(table: str) -> str:
    """Build SQL that counts powers and keywords per class and level, skipping invalid levels."""
    parsed = f"SELECT classname, {LEVEL} AS level, {words(STAT_BLOCK_TEXT)} AS words FROM {table}"
    return keyword_counts(
        f"SELECT * FROM ({parsed}) WHERE level IS NOT NULL", "classname, level"
    )


PARSED_COUNTS = f"""
SELECT file_name, line_no, class_level, {decoded("class_level")}, keyword, occurrences
FROM (
    SELECT file_name, line_no,
        replace(regexp_extract(line_text, {COUNT_LINE_PATTERN}, 1), '''''', '''') AS class_level,
        replace(regexp_extract(line_text, {COUNT_LINE_PATTERN}, 2), '''''', '''') AS keyword,
        TRY_CAST(regexp_extract(line_text, {COUNT_LINE_PATTERN}, 3) AS BIGINT) AS occurrences
    FROM count_lines WHERE regexp_matches(line_text, {COUNT_LINE_PATTERN})
)
"""

LINE_COUNTS = """
SELECT class_level, keyword, count(*) AS occurrences
FROM (
    SELECT pieces[1] AS class_level, unnest(list_prepend('total', pieces[2:])) AS keyword
    FROM (SELECT string_split(line_text, ' ') AS pieces FROM keyword_lines WHERE line_text <> '')
)
GROUP BY ALL
"""

LINE_RECORDS = f"""
SELECT file_name, line_no, dumped_at, {decoded("pieces[1]")},
    list_filter(pieces[2:], lambda w: w <> '') AS words
FROM (SELECT *, string_split(line_text, ' ') AS pieces FROM keyword_lines WHERE line_text <> '')
"""

LATEST_REVISIONS = """
SELECT * FROM power_revisions
QUALIFY row_number() OVER (PARTITION BY power_id ORDER BY scraped_at DESC, revision_id DESC) = 1
"""

LABELLED_SCORES = """
SELECT DISTINCT * FROM holdout_scores
WHERE NOT isnan(score) AND score BETWEEN 0 AND 1 AND survived IN (0, 1)
"""
