WITH frequencies AS (
    SELECT variant_id, variant_set_id, contig, start_pos // 1000000 AS block, population,
           count(*) AS n, count(*) FILTER (allele > 0) / count(*) AS p
    FROM (SELECT *, unnest(genotype) AS allele
          FROM (SELECT DISTINCT ON (variant_id, callset_id) * FROM variant_calls
                WHERE n_alternates > 0 AND variant_set_id IN ('atlas', 'study')
                ORDER BY variant_id, callset_id, call_index))
    JOIN callsets USING (callset_id, variant_set_id)
    WHERE population IS NOT NULL AND allele >= 0
    GROUP BY ALL HAVING n > 1
),
blocks AS (
    SELECT a.variant_set_id, a.population AS population_a, b.population AS population_b,
           count(*) AS n_records, sum(a.p * (1 - b.p) + b.p * (1 - a.p)) AS total,
           sum((a.p - b.p) ** 2 - a.p * (1 - a.p) / (a.n - 1) - b.p * (1 - b.p) / (b.n - 1))
               AS excess
    FROM frequencies a JOIN frequencies b USING (variant_id)
    WHERE a.population < b.population AND a.p * (1 - b.p) + b.p * (1 - a.p) > 0
    GROUP BY a.variant_set_id, a.population, b.population, a.contig, a.block
)
SELECT variant_set_id, population_a, population_b, sum(n_records)::BIGINT AS n_records,
       count(*) AS n_blocks, sum(excess) / sum(total) AS fst,
       if(count(*) > 1, sqrt((count(*) - 1) * var_pop(in_others)), NULL) AS standard_error
FROM (SELECT *, sum(excess) OVER rest / sum(total) OVER rest AS in_others FROM blocks
      WINDOW rest AS (PARTITION BY variant_set_id, population_a, population_b
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                      EXCLUDE CURRENT ROW))
GROUP BY ALL
