"""Test carrier matrix operations that avoid materialising the similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from genoframe.functions.arrow import matrix_to_lists
from genoframe.operators import carriers, krylov, similarity
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.operators.ordination import Ordination, compute_axes_matrix_free
from genoframe.sources.folders import checkpointed
from tests.support.compare import collect_tuples
from tests.support.kernels import capture_arrow_kernel, measure_peak_memory_mb


@pytest.fixture(params=[2, 8], ids=["two blocks", "one block"])
def matrix(request, spark, monkeypatch):
    monkeypatch.setattr(carriers, "BLOCK_SIZE", request.param)
    samples = SampleIndex.of(
        spark.createDataFrame(list(zip("abcd")), "callset_id string")
    )
    rows = [(list("aac"), 1), (list("bc"), 3), (list("ax"), 2)]
    carriers_df = spark.createDataFrame(rows, "carriers array<string>, weight int")
    return CarrierMatrix.from_lists(carriers_df, samples)


def test_diagonal_squares_duplicate_counts_and_applies_row_weights(matrix):
    assert collect_tuples(similarity.diagonal(matrix)) == [
        (0, 4 + 2),
        (1, 3),
        (2, 1 + 3),
    ]


def test_matrix_free_axes_match_dense_axes_and_checkpoint_once(matrix, monkeypatch):
    def collect_coordinates(axes_df):
        return np.array(
            [row[1] for row in collect_tuples(axes_df, "callset_id", "coordinates")]
        )

    def checkpoint_spy(df):
        checkpoints.append(df)
        return checkpointed(df)

    expected = collect_coordinates(Ordination(matrix).axes(2))
    checkpoints = []
    monkeypatch.setattr(carriers, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(krylov, "checkpointed", checkpoint_spy)
    assert collect_coordinates(compute_axes_matrix_free(matrix, 2)) == pytest.approx(
        expected, abs=1e-6
    )
    assert len(checkpoints) == 1


def test_sum_marginals_memory_is_bounded_for_full_batch(spark):
    ones = np.ones((10_000, 300), int)
    list_cols = {
        "members": matrix_to_lists(ones * np.arange(300)),
        "counts": matrix_to_lists(ones),
    }
    batch = pa.record_batch(
        {**list_cols, "weight": ones[:, 0], "total": ones.sum(axis=1)}
    )
    kernel = capture_arrow_kernel(
        similarity._sum_marginals, spark.createDataFrame(pa.table(batch[:1]))
    )
    partial_sums, peak_mb = measure_peak_memory_mb(
        lambda: pa.Table.from_batches(kernel([batch, batch[:0]]))
    )
    sums = partial_sums.group_by("i").aggregate(
        [("row_sum", "sum"), ("diagonal", "sum")]
    )
    assert sums["row_sum_sum"].to_pylist() == [3_000_000] * 300
    assert sums["diagonal_sum"].to_pylist() == [10_000] * 300
    assert peak_mb < 30
