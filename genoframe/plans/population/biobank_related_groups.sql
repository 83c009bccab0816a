WITH RECURSIVE related AS (
    SELECT unnest([callset_a, callset_b]) AS one, unnest([callset_b, callset_a]) AS other
    FROM rare_sharing WHERE shared >= 6
),
reached(callset_id, member) AS (
    SELECT callset_id, callset_id FROM biobank_callsets
    UNION
    SELECT callset_id, other FROM reached JOIN related ON one = member
)
SELECT callset_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM related WHERE one = callset_id) AS n_related
FROM reached
GROUP BY callset_id
