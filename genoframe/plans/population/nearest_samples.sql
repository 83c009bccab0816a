WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY callset_id) AS size
    FROM (SELECT DISTINCT site, callset_id FROM variant_calls JOIN callsets USING (callset_id)
          WHERE list_max(genotype) > 0)
),
compared AS (
    SELECT a.callset_id, b.callset_id AS neighbor_id, count(*) AS shared,
           shared / (a.size + b.size - shared) AS jaccard
    FROM carried a JOIN carried b ON a.site = b.site AND a.callset_id <> b.callset_id
    GROUP BY a.callset_id, b.callset_id, a.size, b.size
)
SELECT callset_id,
       (row_number() OVER (PARTITION BY callset_id ORDER BY jaccard DESC, neighbor_id))::INTEGER
           AS neighbor_rank,
       neighbor_id, shared, jaccard
FROM compared
QUALIFY neighbor_rank <= 5
