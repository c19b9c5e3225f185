"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    lower,
    md5,
    regexp_extract_all,
    transform,
    unhex,
    xxhash64,
)

from mobility.operators.joins import look_up, measure_size, split_by_bloom_filter
from mobility.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def tokenize_lowercase() -> Column:
    """Split ``text`` into lowercase tokens of Unicode letters, marks and digits."""
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, sending all values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return transform(array(value), lambda x: function(x))[0]


def document_key() -> Column:
    """Build a 16-byte key that identifies a document even if its ID is null or duplicated."""
    return unhex(md5(concat_ws(":", col("doc_id"), xxhash64(text_or_empty()))))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    struct_col = unique_column_name(df, "fields_")
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col, {})


def join_sparse_results(
    df: DataFrame, results_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join wide rows to results for a subset of them (``inner``, ``left`` or ``left_anti``).

    ``results_df`` is broadcast if its measured size is small enough. Otherwise, a Bloom filter on
    its keys excludes rows that cannot match from the shuffle, and ``df`` is scanned twice unless
    the join is inner. Adaptive query execution handles any skew.
    """
    if measure_size(results_df).fits_broadcast():
        return df.join(broadcast(results_df), join_key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, results_df, xxhash64(join_key)
    )
    joined_df = candidates_df.join(results_df.hint("merge"), join_key, how)
    return joined_df.union(unmatched_df.join(results_df.limit(0), join_key, how))


def join_annotations(
    df: DataFrame,
    join_key: Column,
    annotations_df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
    *,
    hot_keys: bool = True,
) -> DataFrame:
    """Left join ``annotations_df``, which must be unique on its ``key`` column.

    Unmatched rows get the value in ``defaults``, or null. Annotations are broadcast only if their
    measured size is small enough, so materialize them first if they are expensive to compute.
    For large annotations, ``hot_keys`` detects skewed keys and joins their rows without a shuffle,
    at the cost of two extra scans of ``df``. If it is false, ``join_sparse_results`` is used.
    """
    aliases = {
        name: unique_column_name(df, f"noted_{name}") for name in annotations_df.columns
    }
    keyed_df, annotations_df = df.withColumn(
        aliases["key"], join_key
    ), annotations_df.withColumnsRenamed(aliases)
    if hot_keys:
        joined_df = look_up(keyed_df, annotations_df, [aliases["key"]], "left")
    else:
        joined_df = join_sparse_results(
            keyed_df, annotations_df, aliases["key"], "left"
        )
    struct_col = unique_column_name(joined_df, "fields_")
    fields = [
        col(alias).alias(name) for name, alias in aliases.items() if name != "key"
    ]
    packed_df = joined_df.withColumn(struct_col, F.struct(*fields)).drop(
        *aliases.values()
    )
    return _flatten_struct(packed_df, struct_col, defaults or {})


def join_document_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join sparse annotations to documents on ``document_key``. See ``join_annotations``."""
    return join_annotations(
        docs, document_key(), annotations_df, defaults, hot_keys=False
    )


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` appears in the ``document`` column of ``excluded_df``."""
    key = unique_column_name(docs, "unwanted")
    keys_df = materialize(excluded_df.select(col("document").alias(key)).distinct())
    return join_sparse_results(
        docs.withColumn(key, document_key()), keys_df, key, "left_anti"
    ).drop(key)


def _flatten_struct(
    df: DataFrame, struct_col: str, defaults: Mapping[str, Column]
) -> DataFrame:
    fields = {
        name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }
    filled_fields = {
        name: coalesce(fields[name], value) for name, value in defaults.items()
    }
    return df.withColumns(fields | filled_fields).drop(struct_col)
