"""Allow or block pages by URL, using rules where one matches and gradient-boosted trees otherwise.

The trees use only lexical URL features. Everything here is a DataFrame expression or aggregation.

Suffixes are target-encoded by their block rate. To avoid label leakage, the rate is computed
out-of-fold during training, with folds grouped by host (or by domain for the top-level domain).
The training data is also augmented with copies of each URL whose suffixes are masked, as if they
were unseen. Unseen suffixes have a dedicated value between the allow-leaning and block-leaning
ones, so the trees learn how to score URLs with new suffixes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.boosting import BoostedTrees
from genoframe.operators.groups import hint_join_by_size
from genoframe.sources.folders import stored

# Pseudo-count of URLs used to smooth a suffix's block rate towards the overall rate.
SUFFIX_PRIOR = 20
N_FOLDS = 5

# Minimum chi-square statistic for a split, to avoid overfitting to a few URLs.
MIN_SPLIT_EVIDENCE = 6.0

# The suffix features to mask in each augmented copy of a labelled URL.
_FEATURE_MASKS = (
    (),
    (),
    ("domain",),
    ("domain", "top_level"),
    ("domain", "top_level", "extension"),
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    blocks: bool


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's page_id, host, path, matching `rule`, `verdict` and block_probability.

    The longest matching rule applies, and blocking rules win ties. If no rule matches, a page is
    blocked when its probability exceeds `threshold`. The trees are trained on the url and blocked
    columns of `labelled`, which defaults to the pages matched by a rule; without labels the
    probability is 0.5. A URL that is null or lacks :// has an empty host and path. Duplicate rows
    are all classified and all count as labels. Other columns are ignored.
    """
    with_rules = _parse_urls(pages, "page_id").withColumn(
        "fit", _longest_matching_rule(rules)
    )
    with_rules = stored(with_rules, "urls")
    if labelled is None:
        labelled = with_rules.select("url", F.col("fit.blocks").alias("blocked"))
    scored = UrlModel.fit(labelled).score(with_rules.select("page_id", "url", "fit"))
    is_blocked = F.coalesce("fit.blocks", F.col("block_probability") > threshold)
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability"
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the `suffixes` statistics, from labelled URLs, that their features use."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(cls, labelled: DataFrame, n_trees: int = 12, depth: int = 3) -> "UrlModel":
        """Train on the url and blocked columns, skipping rows with a null label."""
        urls = _parse_urls(
            labelled.filter("blocked IS NOT NULL"), F.col("blocked").cast("boolean")
        )
        block_rate = urls.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
        suffixes = stored(_count_suffixes(urls), "suffixes")
        suffixes = hint_join_by_size(suffixes, N_FOLDS * suffixes.count())
        featurized = _add_features(urls, suffixes, block_rate, _suffix_folds())
        feature_cols = [name for name in featurized.columns if name not in urls.columns]
        regularization = {
            "ridge": len(_FEATURE_MASKS),
            "min_gain": MIN_SPLIT_EVIDENCE * len(_FEATURE_MASKS),
        }
        augmented = _augment_with_feature_masks(featurized)
        trees = BoostedTrees.fit(
            augmented, feature_cols, "blocked", n_trees, depth, **regularization
        )
        return cls(trees, suffixes, block_rate)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add or replace the host, path and block_probability columns, derived from url."""
        urls = _parse_urls(pages, F.struct("*").alias("page"))
        no_holdout = dict.fromkeys(_suffix_hashes(), F.lit(N_FOLDS))
        featurized = _add_features(urls, self.suffixes, self.block_rate, no_holdout)
        scored = featurized.withColumn("block_probability", self.trees.probability())
        added_cols = ["host", "path", "block_probability"]
        passthrough_cols = [
            F.col("page")[name].alias(name)
            for name in pages.columns
            if name not in added_cols
        ]
        return scored.select(*passthrough_cols, *added_cols)


def _parse_urls(pages: DataFrame, passthrough_col: Column | str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_PATH_PATTERN, 1), _UPPER, _UPPER.lower()
    )
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    return pages.select(
        passthrough_col, url.alias("url"), host.alias("host"), path.alias("path")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, blocks: boolean>")
    )
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), not rule.blocks)
    ):
        name = F.lit(rule.host + rule.path)
        blocks = F.lit(rule.blocks)
        matched_rule = matched_rule.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(name.alias("rule"), blocks.alias("blocks")),
        )
    return matched_rule


def _suffix_hashes() -> dict[str, Column]:
    """Return hashes of the top-level domain, the domain and the file extension."""
    suffixes = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.lower(F.regexp_extract("path", r"\.([^./]*+)\z", 1)),
    }
    return {name: F.xxhash64(F.lit(name), suffix) for name, suffix in suffixes.items()}


def _suffix_folds() -> dict[str, Column]:
    """Return a URL's fold per suffix type, grouped by domain for the top level, else by host."""
    group_keys = {
        "top_level": _suffix_hashes()["domain"],
        "domain": "host",
        "extension": "host",
    }
    return {
        name: F.pmod(F.hash(key), F.lit(N_FOLDS)) for name, key in group_keys.items()
    }


def _count_suffixes(urls: DataFrame) -> DataFrame:
    """Return n_seen and n_blocked arrays per suffix: each out-of-fold count, then the total."""
    folds = _suffix_folds()
    structs = [
        F.struct(suffix.alias("suffix"), folds[name].alias("fold"))
        for name, suffix in _suffix_hashes().items()
    ]
    out_of_fold = [F.col("fold") != fold for fold in range(N_FOLDS + 1)]
    return (
        urls.select("blocked", F.inline(F.array(structs)))
        .groupBy("suffix")
        .agg(
            F.array([F.count_if(cond) for cond in out_of_fold]).alias("n_seen"),
            F.array(
                [F.count_if(cond & F.col("blocked")) for cond in out_of_fold]
            ).alias("n_blocked"),
        )
    )


def _augment_with_feature_masks(featurized: DataFrame) -> DataFrame:
    augmented = featurized.withColumn(
        "view", F.explode(F.lit(list(range(len(_FEATURE_MASKS)))))
    )
    for name in _suffix_hashes():
        is_masked = F.col("view").isin(
            [i for i, mask in enumerate(_FEATURE_MASKS) if name in mask]
        )
        augmented = augmented.withColumn(
            name, F.when(is_masked, 0).otherwise(F.col(name))
        )
    return augmented


def _add_features(
    urls: DataFrame,
    suffixes: DataFrame,
    block_rate: float,
    holdout_folds: dict[str, Column],
) -> DataFrame:
    """Add the feature columns, each quantized to a fixed scale of at most 256 integer bins.

    A suffix is encoded as the deviation of its block rate from the overall rate, excluding its fold
    in `holdout_folds`. The value 0 is reserved for unseen suffixes.
    """

    def bin_count(count: Column) -> Column:
        return F.floor(8 * F.log2(1 + count))

    def bin_match_ratio(pattern: str, col_name: str) -> Column:
        return F.floor(
            64 * F.regexp_count(col_name, F.lit(pattern)) / (1 + F.length(col_name))
        )

    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    # Strip the top-level domain so that it cannot leak through lexical features when it is masked.
    stripped_cols = {
        "bare_url": F.regexp_replace("url", r"(://[^/?#]*)\.[^./?#]*+", "$1"),
        "bare_host": F.regexp_replace("host", r"\.[^.]*+\z", ""),
    }
    featurized = urls.withColumns(stripped_cols).withColumns(
        {
            "length": bin_count(F.length("bare_url")),
            "host_length": bin_count(F.length("bare_host")),
            "host_depth": bin_count(F.regexp_count("host", F.lit(r"[^.]+"))),
            "path_depth": bin_count(F.regexp_count("path", F.lit("[^/]+"))),
            "n_parameters": bin_count(F.regexp_count(query, F.lit("[^&;]+"))),
            "digit_ratio": bin_match_ratio("[0-9]", "bare_url"),
            "host_digit_ratio": bin_match_ratio("[0-9]", "bare_host"),
            "entropy": F.floor(8 * _entropy("bare_url") + 1e-9),
        }
    )
    for name, suffix in _suffix_hashes().items():
        n_seen, n_blocked = (
            F.get(count_col, holdout_folds[name])
            for count_col in ("n_seen", "n_blocked")
        )
        deviation = (n_blocked - n_seen * block_rate) / (n_seen + SUFFIX_PRIOR)
        featurized = (
            featurized.withColumn("suffix", suffix)
            .join(suffixes, "suffix", "left")
            .withColumn(
                name, F.when(n_seen > 0, 2 * F.floor(16 * deviation) + 1).otherwise(0)
            )
            .drop("suffix", "n_seen", "n_blocked")
        )
    return featurized.drop(*stripped_cols)


def _entropy(col_name: str) -> Column:
    """Return the character-level Shannon entropy of a string column, in bits."""

    def accumulate(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(col_name, character)) / F.length(col_name)
        return acc - F.zeroifnull(frequency * F.log2(frequency))

    characters = F.array_distinct(F.regexp_extract_all(col_name, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), accumulate)
