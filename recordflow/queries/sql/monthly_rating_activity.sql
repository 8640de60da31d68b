-- uses: dated_ratings
SELECT date_trunc('month', rating_day)::DATE AS month_start, count(*) AS ratings,
    count(DISTINCT user_id) AS raters,
    count(DISTINCT user_id) FILTER (rating_day = first_day) AS new_raters,
    sum(count(*)) OVER (ORDER BY month_start)::BIGINT AS running_ratings,
    avg(rating) AS mean_rating
FROM (SELECT *, min(rating_day) OVER (PARTITION BY user_id) AS first_day FROM dated_ratings)
GROUP BY month_start
