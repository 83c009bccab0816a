"""Test that base counting uses bounded memory regardless of the number of bases in a batch."""

import numpy as np
import pyarrow as pa

from genoframe.functions.arrow import matrix_to_lists
from genoframe.operators import bases
from genoframe.sources.tables import Tables
from tests.support.kernels import capture_arrow_kernel, measure_peak_memory_mb

N_ROWS = 10_000
TRACK_COLUMNS = {"read_group_set_id": ["s"] * N_ROWS, "contig": ["1"] * N_ROWS}


def test_tally_reads_memory_is_bounded_for_full_batch(spark, empty):
    qualities = matrix_to_lists(np.full((N_ROWS, 250), 40, np.int32))
    read_cols = {
        "aligned_sequence": [b"A" * 250] * N_ROWS,
        "aligned_quality": qualities,
    }
    batch = pa.record_batch(
        {**TRACK_COLUMNS, "pos": np.arange(N_ROWS)[::-1] * 100, **read_cols}
    )
    tallies = capture_arrow_kernel(bases.tally_reads, Tables(spark, empty).reads())(
        [batch, batch[:0]]
    )
    totals = (output["counts"].flatten().sum().as_py() for output in tallies)
    n_bases, peak_mb = measure_peak_memory_mb(lambda: sum(totals))
    assert n_bases == 250 * N_ROWS
    assert peak_mb < 40


def test_call_alleles_memory_is_bounded_for_full_batch(spark):
    cells = np.tile(np.arange(256, dtype=np.int32) * 128 + ord("A"), (N_ROWS, 1))
    list_cols = {
        "cells": matrix_to_lists(cells),
        "counts": matrix_to_lists(np.ones(cells.shape, int)),
    }
    key_cols = {"tile": np.arange(N_ROWS) // 5, "side": np.zeros(N_ROWS, np.int32)}
    batch = pa.record_batch({**TRACK_COLUMNS, **key_cols, **list_cols})
    kernel = capture_arrow_kernel(
        bases.call_alleles, spark.createDataFrame(pa.table(batch[:1]))
    )
    depths, peak_mb = measure_peak_memory_mb(
        lambda: np.concatenate([output["depth"] for output in kernel([batch])])
    )
    assert depths.tolist() == [5] * (256 * N_ROWS // 5)
    assert peak_mb < 40
