"""Check that results are unchanged when tasks fail midway and retry, as after executor loss."""

from functools import partial

import pytest
from pyspark import TaskContext

from mobility.llm import jobs, mixing, repeats, sharding
from mobility.session import run_concurrently
from tests.llm.support import make_documents, make_df, prose
from tests.support import rows

OPERATORS = {
    "sharding": partial(sharding.assign_shards, shards=3),
    "mixing": lambda docs: mixing.resample_corpus(
        docs, jobs.compute_mixing_rates(docs)
    ),
    "repeats": repeats.remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_is_deterministic_when_retried_tasks_reorder_rows(spark, name):
    def fail_once_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("executor lost, as made up for the test")
            yield batch[::-1]

    texts = [prose(seed % 30) for seed in range(40)]
    docs = make_df(
        spark,
        make_documents(texts[:25]) + make_documents(texts[25:], 25, source="books"),
    )
    flaky_docs = docs.coalesce(2).mapInArrow(fail_once_then_reverse, docs.schema)
    operator = OPERATORS[name]
    baseline, retried = run_concurrently(
        spark, lambda: rows(operator(docs)), lambda: rows(operator(flaky_docs))
    )
    assert baseline == retried
