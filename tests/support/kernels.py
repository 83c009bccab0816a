"""Helpers to run an operator's Arrow kernel in-process and measure its memory usage."""

import tracemalloc
from unittest.mock import patch


def capture_arrow_kernel(operator, df):
    """Return the last function that an operator passes to `mapInArrow`."""
    df_type = type(df)
    with patch.object(
        df_type, "mapInArrow", autospec=True, side_effect=df_type.mapInArrow
    ) as spy:
        operator(df)
    return spy.call_args.args[1]


def measure_peak_memory_mb(func):
    """Call `func` and return its result and the peak Python and NumPy memory allocated, in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
