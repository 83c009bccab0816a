SELECT callset_a, callset_b, sum(shared)::BIGINT AS shared
FROM shared_calls
WHERE callset_a IN (SELECT callset_id FROM callsets)
  AND callset_b IN (SELECT callset_id FROM callsets)
GROUP BY ALL
