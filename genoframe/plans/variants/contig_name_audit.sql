SELECT variant_set_id, reference_name, contig,
       CASE WHEN contig IS NULL THEN 'dropped' WHEN contig_length IS NULL THEN 'unknown'
            ELSE 'known' END AS status,
       count(*) AS n_records, sum(n_calls)::BIGINT AS n_calls
FROM all_records LEFT JOIN contigs USING (contig)
GROUP BY ALL
