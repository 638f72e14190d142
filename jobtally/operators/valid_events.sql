-- Tracking rows with a job and a strict time after the first mark.
SELECT *, strict_time(ts) AS event_time, coalesce(bid, 0)::DOUBLE AS price
FROM tracking
WHERE job_id IS NOT NULL AND strict_time(ts) > TIMESTAMP '1998-01-01'
