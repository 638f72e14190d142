WITH RECURSIVE phones AS (
    SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM applications
), details(id, detail) AS (
    SELECT id, 'email ' || lower(trim(email, ' ')) FROM applications WHERE email LIKE '%@%'
    UNION ALL
    SELECT id, 'phone ' || digits FROM phones
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
    UNION ALL
    SELECT id, 'account ' || read_id(user_id) FROM applications WHERE read_id(user_id) IS NOT NULL
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY detail) AS hub FROM details
), links(a, b) AS (
    SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes
), reached(id, origin) AS (
    SELECT id, id FROM applications
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT id AS application_id, min(origin) AS person_id,
    count(*) OVER (PARTITION BY min(origin)) AS person_applications
FROM reached
GROUP BY id
