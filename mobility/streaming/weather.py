"""Streaming job that ingests weather responses from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import weather_store
from mobility.operators.weather_series import LOCATION_DAY_KEYS
from mobility.schemas import WEATHER_SERIES, WEATHER_VARIABLES
from mobility.session import run_concurrently
from mobility.streaming.runner import StreamJob


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Decode responses as they land and upsert the latest reading per location and day.

    Each batch is merged into ``current_weather``, which keeps the most recently fetched reading
    even if responses arrive out of order. Each malformed response is written once to
    ``weather_quarantine``. Returns only the daily readings that came from a response.
    """
    job = StreamJob(spark, data_dir, warehouse_dir)
    table = weather_store.open_location_weather(job.warehouse)

    def write_batch(batch: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: weather_store.upsert_responses(table, batch),
            lambda: weather_store.quarantine_malformed(job.warehouse, batch),
        )

    job.run(
        "current_weather",
        job.feed("weather_series", WEATHER_SERIES, landing_dir),
        write_batch,
    )
    readings = table.read().dropna(subset="response_id")
    return readings.select(*LOCATION_DAY_KEYS, "response_id", *WEATHER_VARIABLES)
