WITH applicants AS (
    SELECT *, coalesce(loose_time(created_date) >= '2024-03-04', false) AS recent,
        CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS person,
        list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled,
        list_count([first_name, last_name, phone_number, email, postal_code, cv_url, user_id,
            created_by, last_modified_by]) AS personal
    FROM applications
), judged_applications AS (
    SELECT *, recent OR (person IS NOT NULL AND bool_or(recent) OVER (PARTITION BY person)) AS kept
    FROM applicants
), visits AS (
    SELECT *, coalesce(loose_time(ts) >= '2024-03-04', false) AS recent,
        list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled
    FROM tracking
), chats AS (
    SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled FROM chat_threads
), judged(table_name, row_key, kept, filled, personal) AS (
    SELECT 'applications', id::VARCHAR, kept, filled, personal FROM judged_applications
    UNION ALL
    SELECT 'chat_threads', id::VARCHAR,
        loose_time(created_date) >= '2024-03-04'
            OR id IN (SELECT read_id(conversation_id) FROM judged_applications WHERE kept),
        filled, list_count([name, description, created_by, last_modified_by])
    FROM chats
    UNION ALL
    SELECT 'tracking', create_time, recent OR (uid <> '' AND bool_or(recent) OVER (PARTITION BY uid)),
        filled, list_count([uid, ua, dl, rl, ed])
    FROM visits
)
SELECT table_name, row_key, kept IS NOT TRUE AS expired,
    (filled - CASE WHEN kept THEN 0 ELSE personal END)::INT AS filled
FROM judged
