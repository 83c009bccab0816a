SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'misfit') AS n_misfit,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       sum(if(status = 'accepted', n_calls, 0))::BIGINT AS n_calls
FROM feed_lines
GROUP BY ALL
