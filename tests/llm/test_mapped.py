"""Tests for sharing large arrays with tasks via memory-mapped files, with or without a shared filesystem."""

from __future__ import annotations

import pickle
import tracemalloc

import numpy as np
import pytest

from farebox.llm.mapped import MemoryMappedValue
from farebox.llm.tasks import ScratchStorage, map_batches


@pytest.mark.parametrize("mounted", [True, False])
def test_tasks_read_snapshot_without_allocating_arrays(spark, mounted):
    arrays = {
        "odd": np.ones(3, np.uint8),
        "large": np.arange(1_000_000),
        "empty": np.empty((0, 4)),
    }
    with ScratchStorage(spark) as scratch:
        shared = (
            scratch.share(arrays) if mounted else MemoryMappedValue(spark, arrays, None)
        )
        arrays["large"][:] = 0

        def read_shared_arrays(batches):
            list(batches)
            tracemalloc.start()
            total = sum(int(array.sum()) for array in shared.value.values())
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            yield [
                [total],
                [peak_bytes < 500_000],
                [shared.value["large"].flags.aligned],
            ]

        result_df = map_batches(
            spark.range(2, numPartitions=2),
            read_shared_arrays,
            "total long, small boolean, aligned boolean",
        )
        assert result_df.collect() == [(499_999_500_003, True, True)] * 2
        assert len(pickle.dumps(shared)) < 2000
