SELECT region_id, bin, set_id, reference_name, greatest(start_pos, bin * 1000000) AS bin_start,
       least(end_pos, (bin + 1) * 1000000) AS bin_end
FROM (SELECT *, unnest(generate_series(start_pos // 1000000, end_pos // 1000000)) AS bin
      FROM scan_regions)
WHERE bin_start < bin_end
