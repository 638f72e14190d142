-- Decoded messages with a job and a time after the first mark.
SELECT *, coalesce(bid, 0) AS price
FROM decoded_messages
WHERE job_id IS NOT NULL AND event_time > TIMESTAMP '1998-01-01'
