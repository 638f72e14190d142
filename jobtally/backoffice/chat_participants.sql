WITH lists AS (
    SELECT id, coalesce(string_split(nullif(name, ''), '&&'), []) AS users,
        coalesce(string_split(nullif(description, ''), '&&'), []) AS emails
    FROM chat_threads
), positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(users), len(emails)))) AS n FROM lists
)
SELECT id AS thread_id, n::INT AS entry_no, read_id(user_text) AS user_id,
    nullif(trim(emails[n], ' '), '') AS email, len(users) = len(emails) AS lists_agree
FROM (SELECT *, users[n] AS user_text FROM positions)
