"""Column expressions for parsing URLs, tolerant of malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

from tallyfold.llm.columns import lower_ascii, text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)\??([^#]*+)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment."""
    return lower_ascii(regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding query and fragment. Host and path are empty without ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def url_key(url: Column) -> Column:
    """Build a SURT-style key, e.g. ``com,example)/a?x=1&y=2``, so a site's pages sort together.

    Ignores the scheme, a leading ``www``, query parameter order and the fragment.
    """
    labels = split(regexp_replace(url_host(url), r"^www\.", ""), r"\.")
    parameters = split(regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 3), "&")
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    path = regexp_replace(url_path(url), r"\A\z", "/")
    return concat_ws(
        "?", concat(array_join(reverse(labels), ","), lit(")"), path), query
    )
