"""Convert raw documents into token shards for language model training.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet and
read back, so stages are never recomputed and survive executor loss. The `sf_dir` directory holds
the documents, labels and benchmark tables. No stage redacts PII or secrets, so apply
`sanitization.sanitize` to the documents first if those must not reach the shards.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genoframe.llm import decontamination, queries, simhash
from genoframe.llm.frames import limit_arrow_batches
from genoframe.llm.queries import read_table
from genoframe.llm.toxicity import ToxicityModel
from genoframe.session import build_session
from genoframe.sources.deliveries import delivery_name
from genoframe.sources.folders import Folder, new_output_path

INPUT_TABLES = ("documents", "labels", "benchmark")

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model trained on the labelled documents in `sf_dir`.

    Scores depend only on the text. Null text is treated as empty, and very long text is scored in
    windows. Duplicate rows get the same result, and a score equal to the threshold counts as toxic.
    Empty input returns no rows.
    """
    train_df = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return ToxicityModel.fit(train_df, labels).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping exactly one row with the lowest doc_id in each group.

    Exact duplicates form a group, as do all null and blank texts. Every shingle contributes to the
    fingerprint, even in very long texts, and tied bits resolve to 0. Empty input returns no rows.
    """
    limit_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that contain a benchmark item. Empty and null texts are kept.

    Very long texts are searched in full, and the containment threshold is inclusive. Duplicate rows
    get the same result. Empty input returns no rows, and an empty benchmark keeps every row.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each row up to three times with its original doc_id.

    Null is treated as a separate source. Null or empty text counts as zero words, and texts are
    never truncated. Duplicate rows tie during sampling and are emitted equally often. Empty input
    returns no rows.
    """
    return queries.production_mixture(docs).apply(docs)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location and checksum, read back from the shards.

    Null or empty text encodes to just the end token, and very long text is not truncated. Null ids
    sort first, and rows sharing an id are ordered by text hash. Empty input writes no shards.
    """
    limit_arrow_batches(spark)
    return queries.write_and_audit_tokens(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Extra columns pass through all but the last.

    Each stage writes to `<output>/<stage>/documents.parquet`, and the last also writes its shards
    to a sibling `tokens` directory. `output` defaults to a new shared directory. Stages commit
    atomically, so rerunning with the same `output` resumes after the last completed stage.
    """
    output_dir = Folder(spark, output or new_output_path(spark, "pipeline"))
    if output:
        _validate_input_manifest(output_dir, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            with output_dir.staging() as staging:
                if stage is write_token_shards:
                    stage = partial(stage, output=(staging / "tokens").path)
                stage(spark, docs, sf_dir).write.parquet(
                    (staging / "documents.parquet").path
                )
                staging.move_to(stage_dir)
        docs = read_table(spark, stage_dir.path, "documents")
        log.info("Rows after %s: %d, in %s", name, docs.count(), stage_dir.path)
    return docs


def _validate_input_manifest(folder: Folder, sf_dir: str) -> None:
    """Record the input fingerprint in a new directory; reject one built from different inputs."""
    tables = (read_table(folder.spark, sf_dir, name) for name in INPUT_TABLES)
    manifest_dir = folder / "_input"
    fingerprint = "-".join(map(delivery_name, tables))
    if not manifest_dir.names() and not folder.names():
        manifest_dir.create_marker(fingerprint)
    if manifest_dir.names() != [fingerprint]:
        raise FileExistsError(
            f"{folder.path} was not made from the present files of {sf_dir}"
        )


def main() -> None:
    """Run the pipeline from the command line or spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus-pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
