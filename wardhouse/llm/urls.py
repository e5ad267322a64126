"""Column expressions for parsing, normalising and resolving URLs.

Unlike Spark's ``parse_url``, these never fail on a malformed URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

from wardhouse.llm.expressions import let

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = "^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no ``://``.
    """
    return lower_ascii(_extract_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return _extract_part(url, "://[^/?#]*([^?#]*)")


def normalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Ignores the scheme, user info, default ports, the host's trailing dot, the fragment and tracking
    parameters, and resolves ``.`` and ``..`` path segments.
    """
    host = regexp_replace(
        substring_index(extract_host(url), "@", -1), r"\.?(?::(?:80|443)?)?\z", ""
    )
    params = split(_extract_part(url, r"://[^?#]*+\??([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    base_url = concat(lit("http://"), host, _remove_dot_segments(extract_path(url)))
    query = nullif(array_join(filtered_params, "&"), lit(""))
    return when(extract_host(url) != "", concat_ws("?", base_url, query))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL, without removing dot segments."""
    origin = _extract_part(base, "^([^/]*//[^/?#]*)")
    prefix = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), _extract_part(base, "^([^/]*)"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), _extract_part(base, "^([^?#]*)"))
        .when(
            (reference == "") | reference.startswith("#"),
            _extract_part(base, "^([^#]*)"),
        )
        .otherwise(
            concat(origin, _extract_part(extract_path(base), "(?s)^(.*)/"), lit("/"))
        )
    )
    return concat(prefix, reference)


def _extract_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = concat(_extract_part(acc, "(?s)^(.*)/[^/]*/"), lit("/"))
        return (
            when(segment.isin(".", "./"), acc)
            .when(segment.isin("..", "../"), parent)
            .otherwise(concat(acc, segment))
        )

    def normalise_path(raw_path: Column) -> Column:
        resolved = aggregate(split(raw_path, "(?<=/)"), lit(""), apply_segment)
        return (
            when(raw_path == "", "/")
            .when(raw_path.contains("/."), resolved)
            .otherwise(raw_path)
        )

    return let(path, normalise_path)
