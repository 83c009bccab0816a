"""Secret scanning that uses ownership to distinguish live credentials from copied examples.

A tutorial key looks like any other, but it appears in the repositories of many unrelated owners,
whereas a leaked key is confined to one owner however often it is repeated. The scan hashes every
candidate in the corpus, counts the distinct repositories and owners per hash, and joins the
resulting verdict back to every occurrence:

- example: found across many owners and repositories;
- filler: too simple to be a credential, such as a string of zeros;
- live: specific to its owner;
- shared: held by a few owners, for example after a fork, and so possibly live too.

The counts also make it safe to look beyond the known credential formats. An opaque token is
reported if it is live or shared, and either looks generated or is declared as a credential
somewhere in the corpus. Raw values never leave the task that found them; only their hashes are
shuffled and stored.
"""

import hmac
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from genoframe.llm.credentials import (
    DECLARING_KINDS,
    FORMAL_KINDS,
    SECRET_KINDS,
    find_candidates,
)
from genoframe.llm.frames import row_key, unused_column_name, whole_text
from genoframe.llm.texts import map_texts
from genoframe.operators.groups import hint_join_by_size
from genoframe.sources.folders import stored

EXAMPLE = "example"
FILLER = "filler"
LIVE = "live"
SHARED = "shared"

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret": pa.string(),
            "is_filler": pa.bool_(),
            "looks_generated": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class OwnershipRules:
    """Owner and repository count thresholds for classifying a value as live or as an example.

    `key` is the HMAC key. Keep it private so that stored hashes cannot be checked against guesses.
    """

    max_live_owners: int = 1
    min_example_owners: int = 3
    min_example_repositories: int = 5
    key: bytes = b""


@dataclass(frozen=True)
class SecretScan:
    """The candidate secrets in each row and the ownership statistics for each value.

    `ownership` has one row per hash (`secret`), with n_owners, n_repositories, n_matches,
    is_declared (whether it is declared as a credential anywhere) and `verdict`.
    """

    rows: DataFrame
    ownership: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        owner: Column,
        repository: Column,
        rules: OwnershipRules = OwnershipRules(),
    ) -> "SecretScan":
        """Scan the documents in a single pass. Repositories are keyed by (owner, repository).

        All null owners count as one, as do an owner's null repositories, so missing data never
        causes a secret to be classified as an example. Nor do duplicate rows, which only increase
        the match count.
        """
        candidates = documents.select(
            "doc_id",
            owner.alias("owner"),
            repository.alias("repository"),
            _hashed_candidates(rules.key).alias("candidates"),
        )
        candidates = stored(
            candidates.withColumn("row", F.monotonically_increasing_id()),
            "secret-candidates",
        )
        return cls(
            candidates,
            stored(_classify_ownership(candidates, rules), "secret-ownership"),
        )

    def findings(self) -> DataFrame:
        """Return each finding's doc_id, owner, repository, kind, start, end and `ownership` columns."""
        return self._findings().drop("row")

    def spans(self) -> DataFrame:
        """Return each row's doc_id and `spans`, sorted by start and then in `SECRET_KINDS` order.

        A span has a kind, a start and an exclusive end in code points, a verdict and its `secret`
        hash. An assignment's span includes the variable name. Spans of different kinds may overlap.
        """
        kind_rank = F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind"))
        span = F.struct("kind", "start", "end", "verdict", "secret").alias("span")
        spans = F.sort_array(F.collect_list(F.struct("start", kind_rank, span)))["span"]
        spans_by_row = self._findings().groupBy("row").agg(spans.alias("spans"))
        has_candidates = F.size("candidates.start") > 0
        empty_spans = F.array().cast(spans_by_row.schema[1].dataType)
        return (
            self.rows.where(has_candidates)
            .join(spans_by_row, "row", "left")
            .select("doc_id", F.coalesce("spans", empty_spans).alias("spans"))
            .union(self.rows.where(~has_candidates).select("doc_id", empty_spans))
        )

    def rotation_list(self) -> DataFrame:
        """Return each owner's live and shared secrets with their repository count and lowest doc_id."""
        exposed = self._findings().where(F.col("verdict").isin(LIVE, SHARED))
        return exposed.groupBy("owner", "secret", "verdict").agg(
            F.count_distinct(F.struct("repository")).alias("n_repositories"),
            F.min("doc_id").alias("first_doc_id"),
        )

    def _findings(self) -> DataFrame:
        # Scale the size estimate: a hash and its counts are about the size of three narrow rows.
        ownership = hint_join_by_size(self.ownership, 3 * self.ownership.count())
        is_exposed = F.col("verdict").isin(LIVE, SHARED)
        is_likely_secret = F.col("looks_generated") | F.col("is_declared")
        return (
            self.rows.select(
                "row", "doc_id", "owner", "repository", F.inline("candidates")
            )
            .join(ownership, "secret")
            .where(F.col("kind").isin(*FORMAL_KINDS) | (is_exposed & is_likely_secret))
            .drop("is_filler", "looks_generated")
        )


def redact_secrets(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    rules: OwnershipRules = OwnershipRules(),
    verdicts: Collection[str] = (LIVE, SHARED),
    marker: str = "[secret]",
) -> DataFrame:
    """Replace each `SecretScan` finding whose verdict is in `verdicts` with `marker`.

    Overlapping findings are merged into one marker. Other texts, including null and empty ones, are
    unchanged, so by default a tutorial keeps its example key. All columns and rows are preserved,
    including duplicates.
    """
    ownership_cols = owner.alias("owner"), repository.alias("repository")
    keyed = documents.select(row_key().alias("doc_id"), "text", *ownership_cols)
    findings = SecretScan.of(
        keyed, F.col("owner"), F.col("repository"), rules
    ).findings()
    locations = findings.where(F.col("verdict").isin(list(verdicts))).select(
        "doc_id", "start", "end"
    )
    locations = stored(locations.distinct(), "secret-places")
    spans = F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans")
    temp_col = unused_column_name(documents)
    spans_by_row = (
        locations.groupBy("doc_id")
        .agg(spans)
        .select(F.struct("doc_id", "spans").alias(temp_col))
    )

    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _redact_spans(text, spans, marker) for text, spans in rows],
            pa.string(),
        )

    redacted = redact(F.when(F.isnotnull(temp_col), whole_text()), f"{temp_col}.spans")
    join_condition = row_key() == F.col(f"{temp_col}.doc_id")
    joined = documents.join(
        hint_join_by_size(spans_by_row, 3 * locations.count()), join_condition, "left"
    )
    return joined.withColumn("text", F.coalesce(redacted, "text")).drop(temp_col)


def _redact_spans(text: str, spans: list[list[int]], marker: str) -> str:
    """Replace each group of overlapping spans with `marker`. Spans must be sorted by start."""
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*parts, text[cursor:]])


def _hashed_candidates(key: bytes) -> Column:
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = [[] for _ in range(len(texts))]
        for row, candidates in find_candidates(texts):
            for candidate in candidates:
                digest = hmac.digest(key, candidate.value.encode(), "sha256")[:16].hex()
                candidates_by_row[row].append(
                    (
                        *candidate[:3],
                        digest,
                        candidate.is_filler,
                        candidate.looks_generated,
                    )
                )
        return pa.array(candidates_by_row, _CANDIDATES_TYPE)

    return map_texts(
        extract_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )


def _classify_ownership(candidates: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Count the owners, repositories and matches of each secret and assign its verdict.

    Aggregating by repository and then by owner avoids a hot key when a value is in every document.
    """
    flag_aggs = [F.bool_or(name).alias(name) for name in ("is_declared", "is_filler")]
    n_repositories, n_matches = (
        F.sum(name).alias(name) for name in ("n_repositories", "n_matches")
    )
    is_widespread = (F.col("n_owners") >= rules.min_example_owners) & (
        F.col("n_repositories") >= rules.min_example_repositories
    )
    verdict = (
        F.when(is_widespread, EXAMPLE)
        .when(F.col("is_filler"), FILLER)
        .when(F.col("n_owners") <= rules.max_live_owners, LIVE)
        .otherwise(SHARED)
    )
    return (
        candidates.select("owner", "repository", F.inline("candidates"))
        .withColumn("is_declared", F.col("kind").isin(*DECLARING_KINDS))
        .groupBy("secret", "owner", "repository")
        .agg(F.count("*").alias("n_matches"), *flag_aggs)
        .groupBy("secret", "owner")
        .agg(F.count("*").alias("n_repositories"), n_matches, *flag_aggs)
        .groupBy("secret")
        .agg(F.count("*").alias("n_owners"), n_repositories, n_matches, *flag_aggs)
        .withColumn("verdict", verdict)
        .drop("is_filler")
    )
