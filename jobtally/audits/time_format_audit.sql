WITH times AS (
    SELECT publisher_id, strict_time(ts) AS strict, loose_time(ts) AS loose FROM tracking
)
SELECT coalesce(publisher_id, 0) AS publisher_id,
    count(*) AS row_count,
    count(*) FILTER (strict > TIMESTAMP '1998-01-01') AS loadable,
    count(*) FILTER (strict IS NULL AND loose > TIMESTAMP '1998-01-01') AS needs_normalizing,
    count(*) FILTER (loose <= TIMESTAMP '1998-01-01') AS too_old,
    count(*) FILTER (loose IS NULL) AS unreadable
FROM times
GROUP BY 1
