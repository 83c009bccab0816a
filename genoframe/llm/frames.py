"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already sets a byte limit.

    The default batch is 10,000 rows, and the JVM and every Python worker hold several copies of it.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "4m")


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same doc_id."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic hash of the seed and columns, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def aggregate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean `label` per doc_id, true if any of its rows is true. Nulls are ignored."""
    non_null_labels = labels.select(
        "doc_id", F.col(column).cast("boolean").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.bool_or("label").alias("label"))
