-- Every topic message with its fields; a field of the wrong JSON type is null.
WITH checked AS (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time),
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            THEN msg_value END AS body
    FROM topic_messages
), fields AS (
    SELECT * EXCLUDE (body),
        body IS NOT NULL AS well_formed,
        body ->> 'ts' AS ts,
        body ->> 'custom_track' AS custom_track,
        body ->> 'source' AS source,
        TRY_CAST((body -> 'bid')::VARCHAR AS DOUBLE) AS bid,
        (body -> 'job_id')::VARCHAR AS job_id,
        (body -> 'campaign_id')::VARCHAR AS campaign_id,
        (body -> 'group_id')::VARCHAR AS group_id,
        (body -> 'publisher_id')::VARCHAR AS publisher_id
    FROM checked
)
SELECT * REPLACE (
        read_id(job_id) AS job_id, read_id(campaign_id) AS campaign_id,
        read_id(group_id) AS group_id, read_id(publisher_id) AS publisher_id
    ),
    strict_time(ts) AS event_time
FROM fields
