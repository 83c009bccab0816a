"""Text writers for per-position tracks and coordinate tables.

Tracks are partitioned by specimen, with one directory for each specimen that has output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.sources.folders import Folder


def write_depth_lines(runs: DataFrame, output: str, contig: str) -> DataFrame:
    """Write `(pos,depth)` lines to `<output>/read_group_set_id=<set>/coverage_<contig>`.

    The constant-depth `runs` must be range-partitioned by set and start_pos, so that lines are
    ordered across a directory's files. Runs are expanded only on write, which avoids sorting or
    shuffling individual positions. Returns read_group_set_id, pos and depth read from the output.
    """
    positions = F.sequence("pos", F.col("end_pos") - 1).cast("array<string>")
    separator = F.concat(F.lit(","), F.col("depth").cast("string"), F.lit(")\n("))
    lines = _format_tuple(
        F.call_function("array_join", positions, separator), F.col("depth")
    )
    renamed_runs = runs.withColumnRenamed("start_pos", "pos")
    track_df = _write_track(
        renamed_runs, "read_group_set_id", lines, output, f"coverage_{contig}"
    )
    return track_df.select(
        "read_group_set_id",
        F.get("fields", 0).cast("long").alias("pos"),
        F.get("fields", 1).cast("long").alias("depth"),
    )


def write_difference_lines(
    differences: DataFrame, output: str, contig: str
) -> DataFrame:
    """Write `(pos,(normal,tumor))` lines to `<output>/tumor_set_id=<set>/diff_<contig>`.

    `differences` must be range-partitioned by tumor and position. Returns tumor_set_id, pos,
    normal_alleles and tumor_alleles read from the output.
    """
    line = _format_tuple(
        F.col("pos"), _format_tuple(F.col("normal_alleles"), F.col("tumor_alleles"))
    )
    track_df = _write_track(differences, "tumor_set_id", line, output, f"diff_{contig}")
    return track_df.select(
        "tumor_set_id",
        F.get("fields", 0).cast("long").alias("pos"),
        F.get("fields", 1).alias("normal_alleles"),
        F.get("fields", 2).alias("tumor_alleles"),
    )


def write_tab_separated(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as headerless TSV, preserving whitespace."""
    df.write.csv(
        path,
        sep="\t",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _format_tuple(first: Column, second: Column) -> Column:
    return F.concat(
        F.lit("("), first.cast("string"), F.lit(","), second.cast("string"), F.lit(")")
    )


def _write_track(
    df: DataFrame, partition_key: str, line: Column, output: str, track_name: str
) -> DataFrame:
    """Write all specimens in one job, move each partition into place and read the lines back."""
    spark = df.sparkSession
    output_dir = Folder(spark, output)
    lines = df.sortWithinPartitions(partition_key, "pos").select(
        partition_key, line.alias("value")
    )
    with output_dir.staging() as staging_dir:
        lines.write.partitionBy(partition_key).text(staging_dir.path)
        targets = {
            partition: output_dir / partition / track_name
            for partition in staging_dir.names()
        }
        for partition, target in targets.items():
            (staging_dir / partition).move_to(target)

    reader = spark.read.schema(f"value string, {partition_key} string").option(
        "basePath", output
    )
    written_lines = (
        reader.text([folder.path for folder in targets.values()]) if targets else lines
    )
    return written_lines.select(
        # Empty partition values are read back as null. IDs are never null, so restore them.
        F.coalesce(partition_key, F.lit("")).alias(partition_key),
        F.split(F.replace(F.btrim("value", F.lit("()")), F.lit("(")), ",").alias(
            "fields"
        ),
    )
