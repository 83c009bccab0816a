WITH carried AS (SELECT *, count(*) OVER (PARTITION BY callset_id) AS size FROM biobank_carriage)
SELECT a.callset_id AS callset_a, b.callset_id AS callset_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM carried a JOIN carried b ON a.site = b.site AND a.callset_id < b.callset_id
GROUP BY a.callset_id, b.callset_id, a.size, b.size
HAVING 10 * shared >= 7 * (a.size + b.size - shared)
