SELECT callset_id, callset_name, variant_set_id,
       row_number() OVER (ORDER BY callset_id) - 1 AS sample_idx,
       split_part(callset_id, '-', 1) AS dataset
FROM (SELECT * FROM callsets
      UNION ALL SELECT * FROM biobank_callsets ANTI JOIN callsets USING (callset_id))
