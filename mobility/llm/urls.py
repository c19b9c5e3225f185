"""URL normalization based on RFC 3986, section 6."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from mobility.llm.columns import evaluate_once

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^:/?#]+)(?::([0-9]*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
_UNRESERVED_ESCAPE = r"^(?i)%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not an absolute URL.

    Lowercases the scheme and host, decodes percent-encoded unreserved characters, and removes
    credentials, default ports, dot segments, tracking parameters and the fragment. The remaining
    parameters are stably sorted by name. Angle brackets, as used in early WARC files, are stripped.
    """

    def rebuild_url(cleaned_url: Column) -> Column:
        scheme, host, port, path, query = (
            regexp_extract(cleaned_url, _URL_PATTERN, i) for i in range(1, 6)
        )
        scheme = lower(scheme)
        host = rtrim(lower(host), lit("."))
        origin = concat(scheme, lit("://"), host, lit(":"), ltrim(port, lit("0")))
        origin = regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$|:$", "$1$2")
        normalized_url = concat_ws(
            "?", concat(origin, _remove_dot_segments(path)), _normalize_query(query)
        )
        return when(cleaned_url.rlike(_URL_PATTERN), normalized_url)

    return evaluate_once(_normalize_escapes(btrim(url, lit(" \t\r\n<>"))), rebuild_url)


def _normalize_escapes(url: Column) -> Column:
    def normalize_part(part: Column) -> Column:
        hex_code = substring(part, 2, 2)
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike("^%[0-9A-Fa-f]{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(part)
        )

    return array_join(transform(split(url, "(?=%)"), normalize_part), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), resolve_segment
    )
    return concat(lit("/"), array_join(resolved_segments, "/"))


def _normalize_query(query: Column) -> Column:
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    keyed_params = transform(
        params,
        lambda param, index: struct(
            substring_index(param, "=", 1).alias("name"),
            index.alias("place"),
            param.alias("text"),
        ),
    )
    return nullif(array_join(sort_array(keyed_params)["text"], "&"), lit(""))
