WITH samples AS (
    SELECT callset_id, count(*) OVER () AS n FROM callsets WHERE variant_set_id = 'atlas'
),
cells AS (
    SELECT callset_a, callset_b, n, coalesce(shared, 0) AS shared
    FROM (SELECT a.callset_id AS callset_a, b.callset_id AS callset_b, a.n
          FROM samples a, samples b)
    LEFT JOIN (SELECT * FROM shared_calls WHERE variant_set_id = 'atlas')
        USING (callset_a, callset_b)
)
SELECT callset_a, callset_b, (sum(shared) OVER (PARTITION BY callset_a))::BIGINT AS row_sum,
       (n * n * shared - n * row_sum - n * sum(shared) OVER (PARTITION BY callset_b)
        + sum(shared) OVER ())::BIGINT / (n * n) AS centered
FROM cells
