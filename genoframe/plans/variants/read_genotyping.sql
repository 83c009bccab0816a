WITH snps AS (
    SELECT DISTINCT contig, start_pos, reference_bases, alternates AS alternate FROM variants
    WHERE reference_bases IN ('A', 'C', 'G', 'T') AND alternates IN ('A', 'C', 'G', 'T')
      AND reference_bases <> alternates
),
placed AS (
    SELECT read_group_set_id, regexp_replace(contig, '^[a-z]*', '') AS contig,
           pos + positions_before + step AS start_pos,
           aligned_sequence[bases_before + step + 1] AS base,
           aligned_quality[bases_before + step + 1] AS quality, pow(10, -quality / 10) AS e
    FROM (SELECT *, unnest(range(n)) AS step
          FROM distinct_reads JOIN read_cigars USING (read_id) JOIN read_units USING (read_id)
          WHERE is_mapped AND regexp_full_match(contig, '[a-z]*[0-9]*') AND mapping_quality >= 30
            AND is_known AND cigar_bases = read_length AND letter IN ('M', '=', 'X'))
),
weighed AS (
    SELECT read_group_set_id, contig, start_pos, reference_bases, alternate,
           count(*) FILTER (base = reference_bases) AS n_ref,
           count(*) FILTER (base = alternate) AS n_alt,
           [sum(log10(if(base = reference_bases, 1 - e, e / 3))), sum(log10((1 - e + e / 3) / 2)),
            sum(log10(if(base = alternate, 1 - e, e / 3)))] AS likelihoods
    FROM placed JOIN snps USING (contig, start_pos)
    WHERE quality >= 30 AND base IN (reference_bases, alternate)
    GROUP BY read_group_set_id, contig, start_pos, reference_bases, alternate
)
SELECT * EXCLUDE (likelihoods),
       ['0/0', '0/1', '1/1'][list_position(likelihoods, list_max(likelihoods))] AS genotype,
       10 * (list_sort(likelihoods)[3] - list_sort(likelihoods)[2]) AS genotype_quality
FROM weighed
