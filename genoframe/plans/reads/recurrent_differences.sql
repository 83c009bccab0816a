SELECT contig, pos, count(*) AS n_compared, count(*) FILTER (differs) AS n_differing,
       count(DISTINCT normal_set_id) FILTER (differs) AS n_patients
FROM pair_alleles
GROUP BY ALL
HAVING n_patients >= 2
