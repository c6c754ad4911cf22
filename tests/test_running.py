"""Tests for concurrent actions and the shared checkpoint directory."""

from contextlib import closing, contextmanager
from types import SimpleNamespace

import pytest

from landfall.concurrency import MAX_PREFETCH, prefetch_resources, run_concurrently
from landfall.storage import materialize, shared_root


def test_all_actions_run_even_if_one_fails(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[lambda: completed.append(True)] * 20])
    assert len(completed) == 20


def test_prefetch_preserves_order_and_closes_all_resources_on_early_exit(spark):
    opened, closed = set(), set()

    @contextmanager
    def open_resource(resource_id):
        opened.add(resource_id)
        try:
            yield resource_id
        finally:
            closed.add(resource_id)

    with closing(
        prefetch_resources(spark, map(open_resource, range(100)))
    ) as resources:
        assert [next(resources), next(resources)] == [0, 1]
        assert closed == {0}
    assert opened == closed == set(range(2 + MAX_PREFETCH))


def test_intermediate_results_are_written_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_does_not_fall_back_to_local_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=sc, conf={}))
