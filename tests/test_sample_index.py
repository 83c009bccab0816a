"""Encoding sample IDs as indexes has low memory overhead beyond the output array."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from genoframe.functions.arrow import lists_to_matrix, to_lists
from genoframe.operators.carriers import SampleIndex
from tests.support.kernels import measure_peak_memory_mb


def test_encodes_full_batch_within_memory_limit(spark):
    ids = pa.array([f"s{n:03d}" for n in range(300)])
    sample_index = SampleIndex.of(
        spark.createDataFrame(pa.table({"callset_id": ids[:200]}))
    )
    with patch.object(F, "arrow_udf") as mock_udf:
        mock_udf.return_value.return_value = F.col
        sample_index.encode(spark.createDataFrame([], "called array<string>"), "called")
    (encode_ids,) = mock_udf.return_value.call_args.args

    batch = to_lists(ids.take(np.tile(np.arange(300), 10_000)), np.arange(10_001) * 300)
    indexes, peak_mb = measure_peak_memory_mb(lambda: encode_ids(batch))
    np.testing.assert_array_equal(
        lists_to_matrix(indexes), np.tile(np.arange(200), (10_000, 1))
    )
    assert peak_mb < 10
    assert encode_ids(batch[:0]).to_pylist() == []
    assert encode_ids(pa.array([None, [], ["s007", None]])).to_pylist() == [[], [], [7]]
