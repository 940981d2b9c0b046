"""Resolving page links against a publisher's site, as a browser would."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obralens.functions.text import col_of

_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
_BASE_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def _remove_dot_segments(path: Column) -> Column:
    """Drop '.' segments and let '..' remove the previous one, never above the root."""
    segs = F.slice(F.split(path, "/", -1), 2, 1 << 30)
    kept = F.aggregate(
        segs, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    # A path ending in '.' or '..' names a folder, so it keeps its trailing slash.
    ends_in_dots = F.element_at(segs, -1).isin(".", "..")
    kept = F.when(ends_in_dots, F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve_url(href: Column | str, base_url: Column | str) -> Column:
    """Absolute URL of a link: hrefs starting with 'http' are kept, others resolved.

    A leading '/' replaces the base path; any other path is joined to the base
    folder.  Query and fragment are kept, and case is never changed.
    """
    h, b = col_of(href), col_of(base_url)
    origin = F.regexp_extract(b, _ORIGIN, 1)
    base_path = F.regexp_extract(b, _BASE_PATH, 1)
    base_dir = F.regexp_replace(base_path, "[^/]*$", "")
    base_dir = F.when(base_dir == "", F.lit("/")).otherwise(base_dir)
    path = F.regexp_extract(h, r"^([^?#]*)", 1)
    rest = F.regexp_extract(h, r"^[^?#]*(.*)$", 1)
    joined = (
        F.when(path.startswith("/"), path)
        .when(path == "", F.when(base_path == "", F.lit("/")).otherwise(base_path))
        .otherwise(F.concat(base_dir, path))
    )
    resolved = F.concat(origin, _remove_dot_segments(joined), rest)
    return F.when(h.startswith("http"), h).otherwise(resolved)
