WITH dosages AS (
    SELECT variant_id, contig, start_pos, callset_id, len([g FOR g IN entries IF g > 0]) AS x
    FROM (SELECT variant_id, contig, start_pos, callset_id, arg_min(genotype, call_index) AS entries
          FROM variant_calls WHERE variant_set_id = 'atlas' AND n_alternates = 1 GROUP BY ALL)
    WHERE list_min(entries) >= 0
),
moments AS (
    SELECT a.variant_id AS variant_a, b.variant_id AS variant_b,
           b.start_pos - a.start_pos AS distance, count(*) AS n,
           n * sum(a.x * b.x) - sum(a.x) * sum(b.x) AS covariance,
           (n * sum(a.x * a.x) - sum(a.x) * sum(a.x)) * (n * sum(b.x * b.x) - sum(b.x) * sum(b.x))
               AS variances
    FROM dosages a JOIN dosages b USING (contig, callset_id)
    WHERE (a.start_pos, a.variant_id) < (b.start_pos, b.variant_id) AND distance <= 2000
    GROUP BY variant_a, variant_b, distance
)
SELECT variant_a, variant_b, distance, n AS n_samples, covariance * covariance / variances AS r2
FROM moments
WHERE variances > 0 AND 2 * covariance * covariance >= variances
