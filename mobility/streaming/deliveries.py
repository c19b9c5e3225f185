"""Apply streamed monthly files to a trip store. One delivery may span several micro-batches."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from mobility.operators import trip_store
from mobility.schemas import SOURCE_FILE
from mobility.sources.warehouse import PartitionedTable

# A month's latest delivery number, and row counts by source file for a subset of its files.
MonthVersion = tuple[int, dict[str, int]]


def bootstrap_store(store: PartitionedTable, trips: DataFrame, keep: int) -> None:
    """Backfill from ``trips`` any of the latest ``keep`` months that are missing from the store."""
    months = {*store.partitions_of(trips), *store.partitions()}.difference(
        store.retired()
    )
    trip_store.hold_months(store, trips, trip_store.newest_months(months, keep))


def apply_batch(
    store: PartitionedTable, batch_df: DataFrame, keep: int | None = None
) -> None:
    """Apply a micro-batch of complete files, then retain only the latest ``keep`` months.

    A newer delivery overwrites its month; older deliveries and retired months are ignored. Files
    from the stored delivery are appended unless any job has already loaded their rows. A partial
    load means an earlier attempt was interrupted, so the month is rewritten to replace those rows.
    """
    incoming_versions = _collect_month_versions(batch_df)
    stored_months = store.partitions()
    months = {*stored_months, *incoming_versions}.difference(store.retired())
    target_months = incoming_versions.keys() & (
        trip_store.newest_months(months, keep) if keep else months
    )
    batch_files = {
        file for _, row_counts in incoming_versions.values() for file in row_counts
    }
    is_from_batch = isnotnull(SOURCE_FILE) & col(SOURCE_FILE).isin(batch_files)
    # A batch usually just extends the stored deliveries, so file statistics prune every row.
    delivery_mismatches = [
        col("delivery_no") != delivery_no
        for delivery_no in {n for n, _ in incoming_versions.values()}
    ]
    conflicts_df = store.read(target_months).filter(
        reduce(or_, delivery_mismatches, is_from_batch)
    )
    stored_versions = _collect_month_versions(
        conflicts_df.withColumn(SOURCE_FILE, when(is_from_batch, col(SOURCE_FILE)))
    )

    to_replace, to_repair, to_append = {}, {}, {}
    for month in target_months:
        delivery_no, row_counts = incoming_versions[month]
        stored_delivery_no, stored_row_counts = stored_versions.get(
            month, (delivery_no, {})
        )
        if month not in stored_months or delivery_no > stored_delivery_no:
            to_replace[month] = delivery_no
        elif delivery_no == stored_delivery_no and not stored_row_counts:
            to_append[month] = delivery_no
        elif delivery_no == stored_delivery_no and stored_row_counts != row_counts:
            to_repair[month] = delivery_no

    if to_replace or to_repair:
        retained_df = store.read(to_repair).filter(~is_from_batch)
        replacement_df = trip_store.only_issues(
            batch_df, to_replace | to_repair
        ).unionByName(retained_df)
        store.replace(replacement_df, rebalance=False)
    if to_append:
        store.append(trip_store.only_issues(batch_df, to_append), rebalance=False)
    if keep:
        trip_store.retain_newest(store, keep)


def _collect_month_versions(df: DataFrame) -> dict[int, MonthVersion]:
    """Collect each month's version. The result is bounded by the months and files in one batch."""
    row_counts = trip_store.file_sizes(df).collect()
    versions = {
        month: (delivery_no, {})
        for month, delivery_no in sorted({row[:2] for row in row_counts})
    }
    for month, delivery_no, file, count in row_counts:
        if file and delivery_no == versions[month][0]:
            versions[month][1][file] = count
    return versions
