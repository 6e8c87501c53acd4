"""Registry of all named queries, for lookup at runtime."""

import inspect

from tallyfold.plans import (
    count_reports,
    keyword_files,
    keyword_lines,
    passenger_features,
    passenger_files,
    passenger_profile,
    powers,
    revisions,
    score_quality,
    streams,
    survival_models,
    web_text,
)
from tallyfold.plans.fallbacks import Query

MODULES = (
    powers,
    web_text,
    keyword_files,
    count_reports,
    keyword_lines,
    revisions,
    passenger_files,
    passenger_profile,
    passenger_features,
    survival_models,
    score_quality,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
