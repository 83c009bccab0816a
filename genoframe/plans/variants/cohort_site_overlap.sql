SELECT array_to_string(list_sort(list_distinct(cohorts)), ',') AS membership, count(*) AS n_sites,
       sum(len(cohorts))::BIGINT AS n_rows,
       count(*) FILTER (len(cohorts) > list_unique(cohorts)) AS n_doubled_sites
FROM (SELECT list(variant_set_id) AS cohorts FROM variants WHERE n_alternates > 0 GROUP BY site)
GROUP BY membership
