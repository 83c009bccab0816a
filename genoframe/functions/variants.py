"""Column expressions for variant classification, site keys and annotations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length

# Plain decimal notation. A cast alone would also accept NaN, Infinity, 1f and 0x1p3.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_variant_by_alternates() -> Column:
    """Check whether a record has an alternate allele. If not, it is a reference block."""
    return list_length("alternate_bases") > 0


def is_variant_by_reference() -> Column:
    """Check that the reference bases are not N, which some callers use to mark reference blocks."""
    return ~F.col("reference_bases").eqNullSafe("N")


def site() -> Column:
    """Return the composite key that identifies a variant across cohorts. Allele order matters."""
    return F.struct(
        "contig",
        "start_pos",
        "end_pos",
        F.coalesce("reference_bases", F.lit("")).alias("reference_bases"),
        empty_if_null("alternate_bases").alias("alternate_bases"),
    )


def site_key() -> Column:
    """Return a 128-bit hash of `site`, so per-call rows need not repeat kilobase-long alleles."""
    return F.unhex(F.md5(F.to_json(site())))


def annotated_frequency() -> Column:
    """Return the first AF annotation as a 32-bit float, or null if missing or non-numeric."""
    raw_af = F.get(F.try_element_at("info", F.lit("AF")), 0)
    return F.when(raw_af.rlike(DECIMAL_PATTERN), raw_af.try_cast("float"))


def frequency_at_least(threshold: float) -> Column:
    """Check whether the annotated frequency is at least `threshold`; null without a valid AF.

    Both sides are compared as 32-bit floats, because 0.7 as a float is less than 0.7 as a double.
    """
    return annotated_frequency() >= F.lit(threshold).cast("float")
