WITH
cigar_operations(operation, letter, uses_positions, uses_bases) AS (
    VALUES ('ALIGNMENT_MATCH', 'M', 1, 1), ('CLIP_HARD', 'H', 0, 0), ('CLIP_SOFT', 'S', 0, 1),
           ('DELETE', 'D', 1, 0), ('INSERT', 'I', 0, 1), ('PAD', 'P', 0, 0),
           ('SEQUENCE_MATCH', '=', 1, 1), ('SEQUENCE_MISMATCH', 'X', 1, 1), ('SKIP', 'N', 1, 0)
),
flat_reads AS (
    SELECT read_id, read_group_set_id, fragment_name, fragment_length,
           alignment IS NOT NULL AS has_alignment,
           alignment.position.reference_name AS contig, alignment.position.position AS pos,
           contig IS NOT NULL AND pos IS NOT NULL AS is_mapped,
           alignment.mapping_quality AS mapping_quality, alignment.cigar AS units,
           aligned_sequence, aligned_quality, coalesce(length(aligned_sequence), 0) AS read_length,
           next_mate_position.reference_name AS mate_contig, next_mate_position.position AS mate_pos
    FROM aligned_reads
),
mapped_reads AS (SELECT * FROM flat_reads WHERE is_mapped),
distinct_reads AS (SELECT DISTINCT ON (read_id) * FROM flat_reads),
read_units AS (
    SELECT read_id, unit_no, unit.operation AS operation, unit.operation_length AS n, letter,
           n * uses_positions AS n_positions, n * uses_bases AS n_bases,
           (sum(n_positions) OVER along - n_positions)::BIGINT AS positions_before,
           (sum(n_bases) OVER along - n_bases)::BIGINT AS bases_before
    FROM (SELECT read_id, unnest(units) AS unit, generate_subscripts(units, 1) AS unit_no
          FROM distinct_reads)
    LEFT JOIN cigar_operations known ON known.operation = unit.operation
    WINDOW along AS (PARTITION BY read_id ORDER BY unit_no)
),
read_cigars AS (
    SELECT read_id, count(letter) = count(unit_no) AS is_known,
           coalesce(string_agg(n || letter, '' ORDER BY unit_no), '') AS cigar,
           coalesce(sum(n_positions), 0)::BIGINT AS cigar_positions,
           coalesce(sum(n_bases), 0)::BIGINT AS cigar_bases
    FROM distinct_reads LEFT JOIN read_units USING (read_id)
    GROUP BY read_id
),
covered_positions AS (
    SELECT read_id, read_group_set_id, contig, mapping_quality, pos AS read_pos,
           unnest(range(pos, pos + read_length)) AS pos
    FROM mapped_reads
),
depths AS (
    SELECT read_group_set_id, contig, pos, count(*) AS depth FROM covered_positions GROUP BY ALL
),
trusted_bases AS (
    SELECT read_id, read_group_set_id, contig, pos AS read_pos, base_index,
           pos + base_index AS pos, base, quality
    FROM (SELECT read_id, read_group_set_id, contig, pos, unnest(range(read_length)) AS base_index,
                 unnest(string_split(aligned_sequence, '')) AS base,
                 unnest(aligned_quality) AS quality
          FROM mapped_reads WHERE mapping_quality >= 30)
    WHERE quality >= 30 AND base_index IS NOT NULL
),
base_shares AS (
    SELECT read_group_set_id, contig, pos, base, count(*) AS n_bases,
           (sum(count(*)) OVER (PARTITION BY read_group_set_id, contig, pos))::BIGINT AS depth
    FROM trusted_bases GROUP BY read_group_set_id, contig, pos, base
),
alleles AS (
    SELECT read_group_set_id, contig, pos, depth,
           string_agg(if(4 * n_bases >= depth, base, ''), '' ORDER BY base) AS alleles
    FROM base_shares GROUP BY ALL
),
distinct_read_alleles AS (
    SELECT read_group_set_id, contig, pos, depth,
           string_agg(if(4 * n_bases >= depth, base, ''), '' ORDER BY base) AS alleles
    FROM (SELECT *, (sum(n_bases) OVER (PARTITION BY read_group_set_id, contig, pos))::BIGINT
                        AS depth
          FROM (SELECT read_group_set_id, contig, pos, base, count(DISTINCT read_id) AS n_bases
                FROM trusted_bases GROUP BY ALL))
    GROUP BY ALL
),
pairs AS (
    SELECT read_group_set_id AS tumor_set_id, normal_set_id
    FROM read_group_sets WHERE normal_set_id IS NOT NULL
),
pair_alleles AS (
    SELECT tumor_set_id, normal_set_id, t.contig, t.pos, n.alleles AS normal_alleles,
           t.alleles AS tumor_alleles, n.depth AS normal_depth, t.depth AS tumor_depth,
           n.alleles <> t.alleles AS differs
    FROM pairs
    JOIN alleles t ON t.read_group_set_id = tumor_set_id
    JOIN alleles n ON n.read_group_set_id = normal_set_id AND n.contig = t.contig AND n.pos = t.pos
),
all_records AS (
    SELECT *,
           CASE WHEN regexp_full_match(reference_name, '[a-z]*[0-9]*')
                THEN regexp_replace(reference_name, '^[a-z]*', '') END AS contig,
           coalesce(len(alternate_bases), 0) AS n_alternates,
           coalesce(array_to_string(alternate_bases, ','), '') AS alternates,
           reference_bases IS NOT DISTINCT FROM 'N' AS is_n_block,
           coalesce(len(calls), 0)::INTEGER AS n_calls,
           concat_ws('|', contig, start_pos, end_pos, coalesce(reference_bases, ''), n_alternates,
                     alternates) AS site,
           CASE WHEN regexp_full_match(trim(info['AF'][1]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(info['AF'][1] AS FLOAT) END AS af,
           coalesce([c.callset_id FOR c IN calls IF list_max(c.genotype) > 0], []) AS carrier_ids
    FROM (SELECT *, false AS in_biobank FROM variant_records
          UNION ALL SELECT *, true FROM biobank_variants)
),
variants AS (SELECT * FROM all_records WHERE contig IS NOT NULL AND NOT in_biobank),
distinct_variants AS (SELECT DISTINCT ON (variant_id) * FROM variants),
record_calls AS (
    SELECT * EXCLUDE (c), c.callset_id AS callset_id, coalesce(c.genotype, []) AS genotype
    FROM (SELECT variant_id, variant_set_id, contig, start_pos, end_pos, site, n_alternates,
                 unnest(calls) AS c, (generate_subscripts(calls, 1) - 1)::INTEGER AS call_index
          FROM (SELECT DISTINCT ON (variant_id) * FROM all_records WHERE NOT in_biobank))
),
variant_calls AS (SELECT * FROM record_calls WHERE contig IS NOT NULL),
shared_calls AS (
    SELECT variant_set_id, callset_a, callset_b, count(*) AS shared
    FROM (SELECT variant_set_id, callset_a, unnest(carrier_ids) AS callset_b
          FROM (SELECT variant_set_id, carrier_ids, unnest(carrier_ids) AS callset_a FROM variants))
    GROUP BY ALL
),
merged_sites AS (
    SELECT site, contig, start_pos, end_pos, coalesce(reference_bases, '') AS reference_bases,
           alternates, count(DISTINCT variant_set_id)::INTEGER AS n_sets,
           sum(n_calls)::INTEGER AS n_calls, flatten(list(carrier_ids)) AS carrier_ids
    FROM variants WHERE variant_set_id IN ('atlas', 'study', 'clinic')
    GROUP BY ALL HAVING count(*) = 3
),
biobank_carriage AS (
    SELECT DISTINCT site, callset_id
    FROM (SELECT site, unnest(carrier_ids) AS callset_id
          FROM all_records WHERE in_biobank AND contig IS NOT NULL)
    SEMI JOIN biobank_callsets USING (callset_id)
),
rare_sharing AS (
    SELECT a.callset_id AS callset_a, b.callset_id AS callset_b, count(*) AS shared
    FROM (SELECT * FROM biobank_carriage QUALIFY count(*) OVER (PARTITION BY site) <= 20) a
    JOIN biobank_carriage b ON a.site = b.site AND a.callset_id < b.callset_id
    GROUP BY ALL
),
feed_lines AS (
    SELECT line_id, received_at,
           doc ->> 'id' AS variant_id, doc ->> 'variantSetId' AS variant_set_id,
           regexp_replace(doc ->> 'referenceName', '^[a-z]*', '') AS contig,
           try_cast(doc ->> 'start' AS BIGINT) AS start_pos,
           try_cast(doc ->> 'end' AS BIGINT) AS end_pos,
           try_cast(doc ->> 'created' AS BIGINT) AS created,
           coalesce(json_array_length(doc, '$.calls'), 0)::INTEGER AS n_calls,
           CASE WHEN (json_type(doc, '$.id') = 'VARCHAR'
                      AND json_type(doc, '$.variantSetId') = 'VARCHAR'
                      AND json_type(doc, '$.referenceName') = 'VARCHAR'
                      AND json_type(doc, '$.start') IN ('BIGINT', 'UBIGINT')
                      AND json_type(doc, '$.end') IN ('BIGINT', 'UBIGINT')
                      AND start_pos BETWEEN 0 AND end_pos) IS NOT TRUE THEN 'rejected'
                WHEN regexp_full_match(doc ->> 'referenceName', '[a-z]*[0-9]*') THEN 'accepted'
                ELSE 'misfit' END AS status
    FROM (SELECT DISTINCT line_id, received_at, if(json_valid(payload), payload, NULL) AS doc
          FROM variant_feed)
)
