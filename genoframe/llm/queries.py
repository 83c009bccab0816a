"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains the documents, labels, benchmark and pages tables, each as `<name>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm import decontamination, simhash, token_files
from genoframe.llm.collocations import mine_collocations
from genoframe.llm.context_tree import fit_context_tree
from genoframe.llm.credentials import FORMAL_KINDS
from genoframe.llm.frames import limit_arrow_batches
from genoframe.llm.identifiers import IDENTIFIER_KINDS
from genoframe.llm.lookups import sum_lookup_values
from genoframe.llm.mixing import Mixture, cyclic_weights
from genoframe.llm.quality import classify_quality
from genoframe.llm.sanitization import sanitize
from genoframe.llm.secret_scans import EXAMPLE, LIVE, SHARED, SecretScan
from genoframe.llm.toxicity import ToxicityModel
from genoframe.llm.unigrams import fit_unigrams
from genoframe.llm.urls import UrlRule, classify_pages
from genoframe.sources.folders import new_output_path

TOXICITY_THRESHOLD = 0.3
CONFIDENT_BLOCK = 0.9
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    UrlRule("com", "/", blocks=False),
    UrlRule("example.com", "/en/", blocks=True),
    UrlRule("www.example.com", "/en/", blocks=False),
    UrlRule("net", "/es/", blocks=True),
    UrlRule("net", "/fr/", blocks=True),
)

# DuckDB reference queries for `benchmark_contamination` and `phrase_collocations`.
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text()
)
PHRASE_COLLOCATIONS_SQL = (
    Path(__file__).with_name("phrase_collocations.sql").read_text()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, identifier counts and changed spans.

    Spans are formatted as comma-separated kind:start:end. base_sha256 hashes the identifier spans.
    """
    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitized_text"),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Re-Pair token shards and read back an audit row for each document."""
    return write_and_audit_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def write_and_audit_tokens(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, decode them and return each row's doc_id, start, n_tokens and ids_crc32.

    `output` defaults to a new shared directory, and `tokenizer_dir` to the TOKENIZER_DIR
    environment variable.
    """
    spark = documents.sparkSession
    output = output or new_output_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_tokens(documents, output, tokenizer_path, END_ID)
    decoded = token_files.read_tokens(spark, output)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in the production mixture."""
    return production_mixture(read_table(spark, data_dir, "documents")).account()


def production_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture the size of the corpus, weighted by `SOURCE_WEIGHTS` and capped at three epochs."""
    weights = cyclic_weights(documents, SOURCE_WEIGHTS)
    return Mixture.plan(documents, weights, share=1.0, max_epochs=3.0)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest doc_id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, shingle_words=4, max_distance=4)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to boosted trees.

    The trees are trained on the table named by `labels` (url, blocked), or on the rule verdicts if
    it is omitted. Rule-matched pages are a biased sample, so blocking then requires high confidence.
    """
    pages = read_table(spark, data_dir, "pages")
    if labels is None:
        return classify_pages(pages, URL_RULES, threshold=CONFIDENT_BLOCK)
    return classify_pages(pages, URL_RULES, read_table(spark, data_dir, labels))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context tree and a word unigram baseline.

    Both models are trained on 90% of the documents; the rest are held out.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    unigrams = fit_unigrams(documents, ~held_out)
    return sum_lookup_values(
        documents, unigrams.lookup, fit_context_tree(documents, ~held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(unigrams.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(model.score(documents), held_out, TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's 5-word shingles."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    scored = classify_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(scored, held_out, 0.5)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per lang among 2- to 4-word phrases seen at least 30 times."""
    documents = read_table(spark, data_dir, "documents")
    return mine_collocations(
        documents, max_words=4, min_count=30, absorbed_percent=80, top=2000
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, along with the matching spans.

    Spans are formatted as in `sanitize_personal_data`. The table has no repository column, so each
    document is treated as a repository and its source as the owner.
    """

    def count_by_verdict(verdict: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.verdict == verdict)).cast(
            "long"
        )

    documents = read_table(spark, data_dir, "documents")
    scan = SecretScan.of(documents, owner=F.col("source"), repository=F.col("doc_id"))
    return scan.spans().select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAL_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*FORMAL_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.array_join("spans.verdict", ",").alias("verdicts"),
        *(
            count_by_verdict(verdict).alias(f"n_{verdict}")
            for verdict in (LIVE, SHARED, EXAMPLE)
        ),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
