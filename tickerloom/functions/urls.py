"""URL helpers. These use string operations because many URLs have no scheme, and ``parse_url`` rejects those."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tickerloom.functions.text import is_missing, strip

# Schemes stripped from a URL before parsing.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def _strip_schemes(url: Column, *schemes: str) -> Column:
    for scheme in schemes:
        url = replace(url, lit(scheme))
    return url


def url_host(url: Column) -> Column:
    """Extract the host and port. Returns an empty string for a path-only URL."""
    return regexp_extract(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), r"^[^/?]*", 0)


def url_path(url: Column) -> Column:
    """Extract the path without its leading slash or query string. Returns an empty string for a host-only URL."""
    return regexp_extract(_strip_schemes(url, *WEB_SCHEMES), r"/([^?]*)", 1)


def url_parameter(url: Column, name: str) -> Column:
    """Extract the undecoded value after the first ``name=``. Returns null if it is missing or empty."""
    suffix = split_part(url, lit(f"{name}="), lit(2))
    return nullif(substring_index(suffix, "&", 1), lit(""))


def absolute_url(url: Column, base_url: str) -> Column:
    """Prefix root-relative paths with ``base_url``. Returns null for missing URLs."""
    trimmed_url = strip(url)
    return when(trimmed_url.startswith("/"), concat(lit(base_url), trimmed_url)).when(
        ~is_missing(url), trimmed_url
    )
