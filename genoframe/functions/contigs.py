"""Contig names and genomic bins. Positions are 0-based and ranges are half-open."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABASE = 1_000_000

# A supported contig name is an optional lowercase prefix such as "chr", then the contig number.
CONTIG_NAME_PATTERN = r"\A[a-z]*([0-9]*)\z"


def is_numbered_contig(name: Column | str) -> Column:
    """Check whether a contig name can be normalized. Names such as X, MT or chr1_alt7 cannot."""
    return F.rlike(name, F.lit(CONTIG_NAME_PATTERN))


def normalized_contig(name: Column | str) -> Column:
    """Strip the prefix so that chr17 and 17 match. Return null for unsupported names."""
    return F.when(
        is_numbered_contig(name), F.regexp_extract(name, CONTIG_NAME_PATTERN, 1)
    )


def position_bin(position: Column | str, width: int = MEGABASE) -> Column:
    """Return the index of the bin [bin * width, (bin + 1) * width) that contains a position."""
    if width < 1:
        raise ValueError(f"bin width must be positive, got {width}")
    return F.call_function("div", position, F.lit(width))
