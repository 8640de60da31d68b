-- uses: rating_lines
SELECT floor((epoch(date_trunc('second', arrived_at)) - epoch_s) / 86400)::BIGINT AS lag_days,
    count(*) AS ratings,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS share_within
FROM rating_lines
WHERE epoch_s BETWEEN 1 AND 4102444799
GROUP BY lag_days
