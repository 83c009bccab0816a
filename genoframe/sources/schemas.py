"""Source table schemas. Schemas are never inferred, so a contig named 17 remains a string."""

INFO_TYPE = "map<string, array<string>>"

CALLS_TYPE = f"""array<struct<
    callset_id string, callset_name string, genotype array<int>,
    genotype_likelihood array<double>, phaseset string, info {INFO_TYPE}>>"""

VARIANT_RECORDS_SCHEMA = f"""
    variant_id string, variant_set_id string, reference_name string, start_pos bigint,
    end_pos bigint, variant_names array<string>, reference_bases string,
    alternate_bases array<string>, info {INFO_TYPE}, created bigint, calls {CALLS_TYPE}"""

# Same fields and order as VARIANT_RECORDS_SCHEMA, using the JSON field names.
VARIANT_JSON_SCHEMA = f"""
    id string, variantSetId string, referenceName string, start bigint,
    `end` bigint, names array<string>, referenceBases string,
    alternateBases array<string>, info {INFO_TYPE}, created bigint,
    calls array<struct<
        callSetId string, callSetName string, genotype array<int>,
        genotypeLikelihood array<double>, phaseset string, info {INFO_TYPE}>>"""

POSITION_TYPE = "struct<reference_name string, position bigint>"

CIGAR_UNITS_TYPE = "array<struct<operation string, operation_length bigint>>"

ALIGNED_READS_SCHEMA = f"""
    read_id string, read_group_set_id string, fragment_name string, fragment_length int,
    aligned_sequence string, aligned_quality array<int>,
    alignment struct<position {POSITION_TYPE}, mapping_quality int, cigar {CIGAR_UNITS_TYPE}>,
    next_mate_position {POSITION_TYPE}, info {INFO_TYPE}"""

# Pruned schemas for per-sample genotypes, read positions, and read bases with quality scores.
GENOTYPE_RECORDS_SCHEMA = """
    variant_id string, variant_set_id string, reference_name string, start_pos bigint,
    end_pos bigint, reference_bases string, alternate_bases array<string>,
    calls array<struct<callset_id string, genotype array<int>>>"""
PLACED_READS_SCHEMA = f"""
    read_id string, read_group_set_id string, aligned_sequence string,
    alignment struct<position {POSITION_TYPE}, mapping_quality int>"""
SCORED_READS_SCHEMA = f"{PLACED_READS_SCHEMA}, aligned_quality array<int>"

CALLSETS_SCHEMA = (
    "callset_id string, callset_name string, variant_set_id string, population string"
)

TABLE_SCHEMAS = {
    "aligned_reads": ALIGNED_READS_SCHEMA,
    "probe_reads": ALIGNED_READS_SCHEMA,
    "variant_records": VARIANT_RECORDS_SCHEMA,
    "admixed_variants": VARIANT_RECORDS_SCHEMA,
    "biobank_variants": VARIANT_RECORDS_SCHEMA,
    "variant_feed": "line_id bigint, received_at timestamp, payload string",
    "callsets": CALLSETS_SCHEMA,
    "admixed_callsets": CALLSETS_SCHEMA,
    "biobank_callsets": CALLSETS_SCHEMA,
    "read_group_sets": "read_group_set_id string, normal_set_id string, callset_id string",
    "contigs": "contig string, contig_length bigint",
    "scan_regions": (
        "region_id bigint, set_id string, reference_name string, start_pos bigint, end_pos bigint"
    ),
    "gene_regions": (
        "gene_id bigint, gene_name string, contig string, start_pos bigint, end_pos bigint"
    ),
    "snp_loci": "locus_id bigint, contig string, pos bigint",
}
