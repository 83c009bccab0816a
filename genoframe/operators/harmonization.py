"""Normalize to one record per cohort and alternate allele, so joins neither drop nor duplicate rows.

Multi-allelic records are split, and their genotypes recoded for each alternate. Nearly all alleles
then have a single row with distinct samples and are processed without shuffling their calls.
Calls are only exploded for the remaining alleles, to deduplicate them by sample.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.arrays import empty_if_null, list_length
from genoframe.functions.contigs import is_numbered_contig, normalized_contig
from genoframe.functions.genotypes import call_count, is_complete
from genoframe.functions.variants import is_variant_by_alternates
from genoframe.operators.groups import hint_shuffle_join, hint_join_by_size, deduplicate
from genoframe.sources.folders import stored
from genoframe.sources.variants import RECORD_COLUMNS

# Info key holding the number of distinct source records for an allele.
SOURCE_RECORDS = "SOURCE_RECORDS"

_SITE_FIELDS = [name for name in RECORD_COLUMNS if name not in ("variant_id", "calls")]


def harmonize(records: DataFrame) -> DataFrame:
    """Return one record per alternate allele, plus the distinct non-variant records unchanged.

    An allele is keyed by variant set, normalized contig, range, reference and alternate; its id is
    a hash of that key. Genotypes are recoded to 1 for that alternate, 0 for any other allele, and
    -1 for a no-call or an invalid allele index.

    Calls are deduplicated by sample, preferring a complete call, then the newest record, the lowest
    variant_id, and the first call in that record. The other fields follow the same record priority.
    AF is subset to the allele, and likelihoods are kept only if it was the sole alternate. AF lists
    of the wrong length and records on non-numbered contigs are dropped.
    """
    records = records.filter(is_numbered_contig("reference_name"))
    alleles = _split_multiallelic(records)
    conflicts = stored(_find_conflicting_alleles(alleles), "contested-alleles")
    conflicts = hint_join_by_size(conflicts, conflicts.count())
    unique_alleles = _recoded(alleles.join(conflicts, "allele", "left_anti"))
    unique_alleles = unique_alleles.withColumn("n_records", F.lit(1))
    merged_alleles = _merge_allele_rows(_recoded(alleles.join(conflicts, "allele")))
    count_info = F.create_map(
        F.lit(SOURCE_RECORDS), F.array(F.col("n_records").cast("string"))
    )
    reference_blocks = deduplicate(
        records.filter(~is_variant_by_alternates()), "variant_id"
    )
    return (
        merged_alleles.union(unique_alleles.select(merged_alleles.columns))
        .withColumns(
            {"variant_id": F.col("allele"), "info": F.map_concat("info", count_info)}
        )
        .select(*RECORD_COLUMNS)
        .union(reference_blocks.select(*RECORD_COLUMNS))
    )


def _split_multiallelic(records: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct `alternate` and add the allele id."""
    contig = normalized_contig("reference_name").alias("contig")
    allele_key = (
        "variant_set_id",
        contig,
        "start_pos",
        "end_pos",
        "reference_bases",
        "alternate",
    )
    return (
        records.withColumn("alternate", F.explode(F.array_distinct("alternate_bases")))
        .fillna({"reference_bases": ""})
        .withColumn("allele", F.md5(F.to_json(F.struct(*allele_key))))
    )


def _find_conflicting_alleles(alleles: DataFrame) -> DataFrame:
    """Return alleles with multiple rows or duplicate samples; n_records counts distinct records."""
    has_duplicate_samples = (
        list_length(F.array_distinct("calls.callset_id")) < call_count()
    )
    return (
        alleles.groupBy("allele", "variant_id")
        .agg(
            ((F.count("*") > 1) | F.bool_or(has_duplicate_samples)).alias("is_doubled")
        )
        .groupBy("allele")
        .agg(
            F.count("*").alias("n_records"), F.bool_or("is_doubled").alias("is_doubled")
        )
        .filter("n_records > 1 OR is_doubled")
        .drop("is_doubled")
    )


def _is_already_encoded() -> Column:
    """Check whether recoding the calls is a no-op (the common case); null if a genotype is null."""
    other_indices = F.array_except(F.flatten("calls.genotype"), F.lit([-1, 0, 1]))
    return (
        (F.size("alternate_bases") == 1)
        & F.isnotnull("alternate")
        & (F.array_size(other_indices) == 0)
    )


def _recoded(alleles: DataFrame) -> DataFrame:
    n_alternates = F.size("alternate_bases")

    def recode_allele_index(index: Column) -> Column:
        matches_alternate = F.get("alternate_bases", index - 1).eqNullSafe(
            F.col("alternate")
        )
        return F.when(
            index.between(0, n_alternates), matches_alternate.cast("int")
        ).otherwise(-1)

    def recode_call(call: Column) -> Column:
        likelihoods = F.when(n_alternates == 1, call["genotype_likelihood"])
        genotype = F.transform(empty_if_null(call["genotype"]), recode_allele_index)
        return call.withField("genotype", genotype).withField(
            "genotype_likelihood", likelihoods
        )

    calls = F.when(_is_already_encoded(), F.col("calls")).otherwise(
        F.transform("calls", recode_call)
    )
    frequencies = F.try_element_at("info", F.lit("AF"))
    allele_af = F.slice(
        frequencies, F.expr("int(array_position(alternate_bases, alternate))"), 1
    )
    base_info = F.map_filter("info", lambda key, _: ~key.isin("AF", SOURCE_RECORDS))
    info_with_af = F.map_concat(base_info, F.create_map(F.lit("AF"), allele_af))
    info = F.when(list_length(frequencies) == n_alternates, info_with_af).otherwise(
        base_info
    )
    return (
        alleles.withColumn("calls", empty_if_null(calls))
        .withColumn("info", F.coalesce(info, F.create_map()))
        .withColumn("alternate_bases", F.array("alternate"))
    )


def _merge_allele_rows(rows: DataFrame) -> DataFrame:
    """Merge to one row per allele. Sites and calls are pre-aggregated map-side to reduce skew."""

    def compare_by_sample(left: Column, right: Column) -> Column:
        ids = left["callset_id"], right["callset_id"]
        return (ids[0] > ids[1]).cast("int") - (ids[0] < ids[1]).cast("int")

    newest_first = F.isnull("created"), F.bitwise_not("created")
    rows = rows.withColumn("rank", F.struct(*newest_first, "variant_id"))
    site = F.min_by(F.struct(*_SITE_FIELDS, "n_records"), "rank").alias("site")
    call_priority = F.struct(
        ~is_complete("call.genotype").eqNullSafe(True), "rank", "place"
    )
    calls = (
        rows.select("allele", "rank", F.posexplode("calls").alias("place", "call"))
        .groupBy("allele", "call.callset_id")
        .agg(F.min_by("call", call_priority).alias("call"))
        .groupBy("allele")
        .agg(F.array_sort(F.collect_list("call"), compare_by_sample).alias("calls"))
    )
    sites = (
        rows.groupBy("allele")
        .agg(site)
        .join(hint_shuffle_join(calls), "allele", "left")
    )
    return sites.select("allele", "site.*", empty_if_null("calls").alias("calls"))
