"""Column expressions for parsing URLs and extracting canonical and redirect URLs from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to be skipped.
_HEAD_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:base|link|meta)\s[^<>]*+)>)"
_BASE_TAG = r"(?is)^base(?=.*\shref\s*=)"
_CANONICAL_TAG = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b)"""
_REFRESH_TAG = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?\s*refresh\b)"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s]*)"""


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_identity(url: Column | str) -> Column:
    """Return a key of host, path and query that ignores scheme, ports 80/443 and fragment; null without a host."""
    host = F.regexp_replace(url_host(url), r":(?:80|443)\z", "")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("://"), F.nullif(host, F.lit("")), path, _extract_url_part(url, 3)
    )


def extract_head_tags(html: Column | str) -> Column:
    """Extract base, link and meta tags without their angle brackets, skipping comments and scripts."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAG), 1), "")


def extract_base_href(tags: Column | str) -> Column:
    """Extract the unresolved base URL for a page's relative links, or null if it has none."""
    base_tag = F.get(F.filter(tags, lambda tag: tag.rlike(_BASE_TAG)), 0)
    return F.nullif(F.regexp_extract(base_tag, _HREF, 1), F.lit(""))


def extract_alias_urls(tags: Column | str) -> Column:
    """Extract the unresolved canonical link and meta refresh targets from the output of ``extract_head_tags``."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(tag.rlike(_CANONICAL_TAG), F.regexp_extract(tag, _HREF, 1))
        target = canonical.when(
            tag.rlike(_REFRESH_TAG), F.regexp_extract(tag, _REFRESH_TARGET, 1)
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    return F.filter(F.transform(tags, extract_target), lambda url: url != "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against ``base``, following RFC 3986."""
    scheme = F.substring_index(base, "://", 1)
    ref_path, suffix = F.regexp_extract(reference, r"^[^?#]*", 0), F.regexp_extract(
        reference, r"(?s)[?#].*", 0
    )
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(url_path(base), r"(?s)^.*/", 0), F.lit("")),
        F.lit("/"),
    )
    path = F.when(ref_path == "", url_path(base)).when(
        ref_path.startswith("/"), ref_path
    )
    path = _remove_dot_segments(path.otherwise(F.concat(base_dir, ref_path)))
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when(
            reference.startswith("#"),
            F.concat(F.substring_index(base, "#", 1), reference),
        )
        .otherwise(F.concat(scheme, F.lit("://"), url_host(base), path, suffix))
    )
