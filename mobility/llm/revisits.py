"""Restore the content of "not modified" revisit records in a web archive.

When a server returns 304 to a crawler, the archive (ISO 28500, WARC) stores only the response
headers. If the validators match, the content is taken from the latest earlier full response for the
same URL, and its headers are updated following HTTP caching rules (RFC 9111, 3.2 and 4.3.4).

Records are rows with ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``,
``truncated``, ``payload_digest``, ``http_status``, ``headers`` (an array of ``name`` and ``value``)
and ``payload``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    last,
    least,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from mobility.llm.columns import (
    evaluate_once,
    quoted,
    unique_column_name,
    with_struct_fields,
)
from mobility.llm.urls import canonical_url
from mobility.operators.ordering import assign_range_chunks
from mobility.session import materialize

RESOLVED = "resolved"
UNVERIFIED = "unverified"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"

# Headers that apply to a single connection, and headers that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_ORDER_COLUMNS = ["url", "date", "is_response", "record_id", "key"]
_SAME_CHUNK_SALT = -1


def resolve_revisits(records: DataFrame, restore_unverified: bool = True) -> DataFrame:
    """Match not-modified records to their originals, adding ``canonical_url`` and ``resolution``.

    Returns only the records with the server-not-modified profile or status 304. The original is
    the latest strictly earlier, non-truncated response with status 200, with ties broken by the
    greatest ``record_id``. It is identified by ``refers_to`` and ``refers_to_date``.

    - ``resolved``: the validators match. ``http_status``, ``payload`` and ``headers`` are copied
      from the original, and the revisit's updatable headers override the original's.
    - ``unverified``: the records have no validator type in common. The record is restored in the
      same way unless ``restore_unverified`` is false.
    - ``validator_mismatch``: the content changed but was not captured. No payload is restored.
    - ``no_earlier_response``: there is no original, or the URL or date is null or invalid.

    Null headers are treated as empty, and a null payload stays null. Duplicate revisits are
    preserved, duplicate responses are deduplicated, and all other columns come from the revisit.
    Payloads are read and shuffled once, and even a heavily skewed URL is spread across many tasks.
    """
    events_df = assign_range_chunks(_build_events(records), _ORDER_COLUMNS)
    prior_responses_df = materialize(_last_response_before_chunks(events_df))
    matched_df = _as_of_join(events_df, prior_responses_df).withColumn(
        "resolution", _resolution_status()
    )

    should_restore = col("resolution").isin(
        [RESOLVED, *[UNVERIFIED] * restore_unverified]
    )
    join_key = when(should_restore, col("original.key")).otherwise(col("key"))
    payloads_df = _salt_payloads(records, prior_responses_df).hint("merge")
    joined_df = matched_df.withColumn("key", join_key).join(
        payloads_df, ["key", "salt"], "left"
    )

    def restore_field(name: str, value: Column) -> Column:
        return when(should_restore, value).otherwise(col("revisit")[name]).alias(name)

    result = struct(
        restore_field("http_status", lit(200)),
        restore_field(
            "headers", _merge_headers(col("original.headers"), col("headers"))
        ),
        restore_field("payload", col("payload")),
        col("url").alias("canonical_url"),
        "resolution",
        col("original.record_id").alias("refers_to"),
        col("original.date").alias("refers_to_date"),
    )
    temp_col = unique_column_name(records, "outcome")
    flattened_df = joined_df.select("revisit", result.alias(temp_col)).select(
        "revisit.*", temp_col
    )
    return with_struct_fields(flattened_df, col(temp_col)).drop(temp_col)


def get_header(headers: Column, name: str) -> Column:
    """Return the trimmed value of the last matching header, or null if it is missing or empty.

    ``name`` must be lowercase.
    """
    matches = F.filter(headers, lambda one: _normalize_header_name(one) == name)
    return nullif(trim(try_element_at(matches, lit(-1))["value"]), lit(""))


def _is_full_response() -> Column:
    is_response = (lower("warc_type") == "response") & (col("http_status") == 200)
    return coalesce(is_response & col("truncated").isNull(), lit(False))


def _record_key() -> Column:
    key_cols = [
        "record_id",
        "warc_type",
        "target_uri",
        "http_status",
        "payload_digest",
        "headers",
    ]
    return unhex(md5(to_json(struct(*key_cols, col("warc_date").cast("string")))))


def _build_events(records: DataFrame) -> DataFrame:
    """Union the full responses and the revisits to resolve, without reading payloads."""
    is_revisit = lower("warc_type").isin("revisit", "response") & (
        col("profile").endswith("/server-not-modified") | (col("http_status") == 304)
    )
    common_cols = [
        canonical_url(col("target_uri")).alias("url"),
        col("warc_date").alias("date"),
        _is_full_response().alias("is_response"),
        "record_id",
        _record_key().alias("key"),
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
    ]
    responses_df = records.filter(
        _is_full_response() & col("warc_date").isNotNull()
    ).select(*common_cols)
    metadata_df = records.withColumn("payload", lit(None).cast("binary"))
    revisits_df = metadata_df.filter(is_revisit & ~_is_full_response()).select(
        *common_cols, struct(*map(quoted, records.columns)).alias("revisit")
    )
    return revisits_df.unionByName(responses_df, allowMissingColumns=True)


def _response_struct() -> Column:
    return when(
        col("is_response"), struct(*_ORDER_COLUMNS, "payload_digest", "headers")
    )


def _last_response_before_chunks(events_df: DataFrame) -> DataFrame:
    """Return the last response before each chunk.

    Aggregating to one row per chunk keeps the unpartitioned window and later broadcasts small.
    """
    preceding_window = Window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events_df.groupBy("chunk")
        .agg(F.max(_response_struct()).alias("last"))
        .select(
            "chunk",
            last("last", ignorenulls=True).over(preceding_window).alias("carried"),
        )
    )


def _as_of_join(events_df: DataFrame, prior_responses_df: DataFrame) -> DataFrame:
    """Return each revisit with its ``original`` response and a ``salt`` for the payload join.

    The salt is the revisit's chunk ID if the original is in an earlier chunk.
    """
    running_window = (
        Window.partitionBy("chunk")
        .orderBy(*_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_response = coalesce("inside", "carried")
    return (
        events_df.withColumn(
            "inside", last(_response_struct(), ignorenulls=True).over(running_window)
        )
        .filter("NOT is_response")
        .join(broadcast(prior_responses_df), "chunk")
        .withColumns(
            {
                "original": when(latest_response["url"] == col("url"), latest_response),
                "salt": when(col("inside").isNull(), col("chunk")).otherwise(
                    _SAME_CHUNK_SALT
                ),
            }
        )
    )


def _salt_payloads(records: DataFrame, prior_responses_df: DataFrame) -> DataFrame:
    """Replicate each payload for its own chunk and every chunk it is forward-filled into."""
    target_chunks_df = prior_responses_df.groupBy("carried.key").agg(
        collect_list("chunk").alias("chunks")
    )
    salts = array_append(coalesce("chunks", array()), _SAME_CHUNK_SALT)
    return (
        records.filter(_is_full_response())
        .select(_record_key().alias("key"), "payload")
        .join(broadcast(target_chunks_df), "key", "left")
        .select("key", explode(salts).alias("salt"), "payload")
        .groupBy("key", "salt")
        .agg(F.max("payload").alias("payload"))
    )


def _resolution_status() -> Column:
    """Determine the resolution status by comparing the revisit's and original's validators.

    Digests must match when both are present and use the same algorithm. ETag takes precedence
    over Last-Modified.
    """
    new_headers = col("headers")
    old_headers = col("original.headers")
    new_etag = get_header(new_headers, "etag")
    old_etag = get_header(old_headers, "etag")
    # A strong ETag on the revisit matches only the same strong ETag; a weak one matches either form.
    same_etag = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    same_version = coalesce(
        same_etag,
        get_header(new_headers, "last-modified")
        == get_header(old_headers, "last-modified"),
    )
    digests = lower("payload_digest"), lower("original.payload_digest")
    algorithms = [substring_index(digest, ":", 1) for digest in digests]
    same_digest = when(algorithms[0] == algorithms[1], digests[0] == digests[1])
    validators_match = least(same_version, same_digest)
    return (
        when(col("original").isNull(), NO_RESPONSE)
        .when(validators_match.isNull(), UNVERIFIED)
        .when(validators_match, RESOLVED)
        .otherwise(MISMATCH)
    )


def _merge_headers(old_headers: Column, new_headers: Column) -> Column:
    """Keep the old headers that are not overridden, in order, and append the allowed new ones."""
    connection_values = F.filter(
        new_headers, lambda one: _normalize_header_name(one) == "connection"
    )["value"]
    options = regexp_extract_all(
        lower(concat_ws(",", connection_values)), lit(r"[^,\s]+"), 0
    )
    excluded_names = concat(lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), options)

    def upsert_headers(updates: Column) -> Column:
        updated_names = transform(updates, _normalize_header_name)
        return concat(_drop_headers(old_headers, updated_names), updates)

    return evaluate_once(_drop_headers(new_headers, excluded_names), upsert_headers)


def _drop_headers(headers: Column, names: Column) -> Column:
    return evaluate_once(
        names,
        lambda excluded: F.filter(
            headers, lambda one: ~array_contains(excluded, _normalize_header_name(one))
        ),
    )


def _normalize_header_name(one: Column) -> Column:
    return lower(trim(one["name"]))
