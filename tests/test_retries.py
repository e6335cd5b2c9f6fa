"""Check that retrying partially completed tasks does not change results or row counts."""

import pytest
from pyspark import TaskContext

from kitwright.distributed.scratch import materialize_counted
from tests.support import to_multiset


@pytest.fixture
def failing_once(tmp_path):
    """Yield a DataFrame transform that fails each task's first attempt halfway through its first batch."""
    failure_marker = tmp_path / "a task has failed"

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                failure_marker.touch()
                raise ConnectionError("executor lost")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_retried_write_counts_each_row_once(spark, failing_once):
    materialized_df, count = materialize_counted(
        failing_once(spark.range(0, 1000, 1, 4))
    )

    assert (count, to_multiset(materialized_df)) == (
        1000,
        to_multiset(zip(range(1000))),
    )
