"""Daily weather CSV files: a header, optional key columns, the date and nine weather variables."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trim, when
from pyspark.sql.types import StringType, StructType

from mobility.functions.text import parse_date, parse_decimal
from mobility.schemas import WEATHER_VARIABLES, schema
from mobility.sources.warehouse import Warehouse

CSV_COLUMNS = ("date", *WEATHER_VARIABLES)

# RFC 4180 quoting. Values are written and read verbatim, including surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Overwrite ``<name>.csv`` in the warehouse and return its path. Each file has a header."""
    path = (warehouse.root / f"{name}.csv").path
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_typed_csv(spark: SparkSession, path: str, csv_schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with a schema, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)


def read_raw_csv(
    spark: SparkSession, path: str, *keys: str, multiline: bool = False
) -> DataFrame:
    """Read unvalidated CSV files: ``keys`` as integers, followed by ``CSV_COLUMNS`` as strings.

    With ``multiline``, quoted values may span lines, but files cannot be split across tasks.
    """
    string_schema = schema(**dict.fromkeys((*keys, *CSV_COLUMNS), StringType()))
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multiline
    )
    return reader.csv(path).withColumns(
        {key: col(key).try_cast("bigint") for key in keys}
    )


def parse_cells(raw_df: DataFrame) -> DataFrame:
    """Parse the string columns into a date and nine floats, dropping repeated header rows.

    Unparseable values become null, and ``bad_cells`` counts those that were not blank. Rows with
    a malformed value or no date keep their ten original values in ``raw``. Other columns pass
    through unchanged.
    """
    parsed_columns = {
        name: parse_decimal(col(name), "float") for name in WEATHER_VARIABLES
    }
    parsed_columns["date"] = parse_date(col("date"))
    parse_error_flags = [
        when(col(name).isNull() & (trim(f"raw.{name}") != ""), 1).otherwise(0)
        for name in CSV_COLUMNS
    ]
    return (
        raw_df.filter(~col("date").eqNullSafe("date"))
        .withColumns({**parsed_columns, "raw": struct(*CSV_COLUMNS)})
        .withColumn("bad_cells", reduce(operator.add, parse_error_flags))
        .withColumn(
            "raw", when((col("bad_cells") > 0) | col("date").isNull(), col("raw"))
        )
    )
