"""String-based URL parsing. URLs are not decoded, validated or case-folded, and ``#`` is not treated as a delimiter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from millrace.functions import ColumnOrName, column

# Schemes that are stripped before parsing.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including any port: the text before the first ``/`` or ``?`` after stripping the scheme."""
    return regexp_extract(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), r"\A[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first ``/`` and the next ``?``. For a bare host, return the host."""
    stripped = _strip_schemes(url, *WEB_SCHEMES)
    return when(
        stripped.rlike("[/?]"), regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value between the first ``name=`` and the next ``&``, or null if it is missing or empty.

    This also matches longer parameter names that end in ``name``.
    """
    remainder = split_part(url, lit(f"{name}="), lit(2))
    return nullif(substring_index(remainder, "&", 1), lit(""))


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    stripped = column(url)
    for scheme in schemes:
        stripped = replace(stripped, lit(scheme))
    return stripped
