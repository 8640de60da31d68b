SELECT *,
    CASE WHEN epoch_s >= epoch(DATE '0001-01-01') AND epoch_s < epoch(DATE '10000-01-01')
        THEN make_timestamp(epoch_s * 1000000) END AS rated_at
FROM film_ratings
