"""DuckDB reference SQL for the page and document queries."""

from tallyfold.plans.shared_sql import keyword_counts, words

DOCUMENT_KEYWORD_COUNTS_SQL = keyword_counts(
    f"SELECT lang, source, {words('text')} AS words FROM documents", "lang, source"
)
