"""Analyses of the biobank, a cohort too large for any step to be quadratic in the sample count.

A site's calls may be split across many records, so a sample carries a site if it is a carrier in
any of them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.variants import frequency_at_least
from genoframe.operators import ancestry, panels, relatedness
from genoframe.operators.carriers import CarrierMatrix, SampleIndex
from genoframe.operators.ordination import component_columns, compute_axes_matrix_free
from genoframe.plans.defaults import COMMON_FREQUENCY
from genoframe.session import run_concurrently
from genoframe.sources.folders import checkpointed, new_output_path
from genoframe.sources.tables import Tables

log = logging.getLogger(__name__)

# Sites with at most this many carriers are rare enough to indicate kinship.
MAX_RARE_CARRIERS = 20


def biobank_pcoa(spark: SparkSession, data_dir: str, *, k: int = 2) -> DataFrame:
    """Compute `k` principal coordinates per sample without materializing the similarity matrix."""
    tables = Tables(spark, data_dir)
    samples = SampleIndex.of(tables["biobank_callsets"].select("callset_id"))
    matrix = CarrierMatrix.of_sites(tables.biobank_variants(), samples)
    return compute_axes_matrix_free(matrix, k).select(
        "callset_id",
        *component_columns(k),
        *component_columns(k, "eigenvalues", "eigenvalue")
    )


def biobank_rare_sharing(
    spark: SparkSession, data_dir: str, *, max_carriers: int = MAX_RARE_CARRIERS
) -> DataFrame:
    """Count the rare sites shared by each pair of samples, omitting pairs that share none."""
    return relatedness.count_shared_rare_sites(
        _load_carried_sites(Tables(spark, data_dir)), max_carriers
    )


def biobank_related_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    max_carriers: int = MAX_RARE_CARRIERS,
    min_shared: int = 6
) -> DataFrame:
    """Group samples into families: connected components of pairs that share many rare sites."""
    tables = Tables(spark, data_dir)
    shared_counts = relatedness.count_shared_rare_sites(
        _load_carried_sites(tables), max_carriers
    )
    related_pairs = shared_counts.filter(F.col("shared") >= min_shared)
    return relatedness.find_related_groups(related_pairs, tables["biobank_callsets"])


def biobank_duplicate_samples(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.7
) -> DataFrame:
    """Find duplicate samples: all pairs whose carried sites are nearly identical."""
    return relatedness.near_duplicates(
        _load_carried_sites(Tables(spark, data_dir)), min_jaccard
    )


def gene_carrier_burden(
    spark: SparkSession, data_dir: str, *, max_af: float = COMMON_FREQUENCY
) -> DataFrame:
    """Count the sites annotated as rarer than `max_af` that each sample carries in each gene."""
    tables = Tables(spark, data_dir)
    rare_variants = tables.biobank_variants().filter(~frequency_at_least(max_af))
    return panels.compute_carrier_burden(rare_variants, tables["gene_regions"])


def ancestry_classifier(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, output: str | None = None
) -> DataFrame:
    """Train on the labelled samples and predict ancestry for all samples from genotypes alone.

    Labelled samples get out-of-fold predictions, so the reported accuracy is cross-validated.
    The model trained on all labels is saved to `output`.
    """
    tables = Tables(spark, data_dir)
    callsets = tables["biobank_callsets"].select("callset_id", "population")
    samples, dosages = run_concurrently(
        spark,
        lambda: ancestry.assign_folds(callsets, n_folds),
        lambda: checkpointed(
            ancestry.sample_dosages(tables.biobank_variants(), callsets)
        ),
    )
    model = ancestry.AncestryModel.learn(dosages, samples, n_folds)
    predictions, _ = run_concurrently(
        spark,
        lambda: checkpointed(model.predict(dosages, samples)),
        lambda: model.save(output or new_output_path(spark, "ancestry-model")),
    )
    for row in (
        ancestry.held_out_accuracy(predictions).orderBy("population").toLocalIterator()
    ):
        log.info("Held-out accuracy for %s, %d samples: %.3f", *row)
    return predictions


def _load_carried_sites(tables: Tables) -> DataFrame:
    return relatedness.get_carried_sites(
        tables.biobank_variants(), tables["biobank_callsets"]
    )
