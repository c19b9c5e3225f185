"""Tests that retrying a partially completed task (e.g. after executor loss) gives the same result."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, udf

from mobility.operators.ordering import with_global_lag
from mobility.sources.warehouse import Warehouse
from tests.support import rows

ROW_COUNT = 4000
EXPECTED_ROWS = [(n,) for n in range(ROW_COUNT)]


@pytest.fixture
def flaky(spark) -> DataFrame:
    """Return a DataFrame whose four partitions each fail near the end of their first task attempt."""

    @udf(returnType="bigint", useArrow=False)
    def fail_on_first_attempt(n: int) -> int:
        if n % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, as made up for the test")
        return n

    df = spark.range(ROW_COUNT, numPartitions=4)
    return df.select(
        fail_on_first_attempt("id").alias("n"), expr("int(id % 3) AS file_month")
    )


@pytest.mark.parametrize("rebalance", [True, False])
def test_rows_are_written_exactly_once_after_task_retry(spark, flaky, rebalance):
    table = Warehouse(spark).table("numbers", flaky.schema, "file_month")
    table.replace(flaky, rebalance=rebalance)
    assert rows(table.read(), "n") == EXPECTED_ROWS


def test_global_lag_preserves_order_after_task_retry(flaky, as_if_large):
    as_if_large()
    lagged_df = with_global_lag(flaky, ["n"], "n", "previous")
    assert rows(lagged_df, "n", "previous") == list(
        enumerate([None, *range(ROW_COUNT - 1)])
    )
