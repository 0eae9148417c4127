"""Tests that scratch tables are retained while needed and deleted afterwards."""

import pytest

from starcast.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from starcast.sources.storage import exists


def test_deletes_intermediate_tables_and_keeps_result_until_scope_exit(spark, written):
    with scratch_scope():
        result_df = materialize_with_cleanup(
            lambda: materialize(spark.range(5), "step").filter("id > 2"), "result"
        )
        assert [exists(spark, path) for _, path in written] == [False, True]
        assert sorted(result_df.collect()) == [(3,), (4,)]
    assert not any(exists(spark, path) for _, path in written)


def test_deletes_intermediate_tables_on_failure(spark, written):
    def materialize_then_fail():
        materialize(spark.range(5), "step")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_with_cleanup(materialize_then_fail, "result")
    assert [exists(spark, path) for _, path in written] == [False]
