-- The time after which the next load takes events.
SELECT coalesce(make_timestamp(epoch_us(max(updated_at))), TIMESTAMP '1998-01-01') AS mark
FROM hourly_facts
