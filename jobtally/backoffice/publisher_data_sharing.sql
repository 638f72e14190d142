WITH lists AS (
    SELECT id, json_extract(CASE WHEN json_valid(data_sharing) THEN data_sharing END, '$[*]')
        AS elements
    FROM publishers
), unpacked AS (
    SELECT id, unnest(elements) AS element, generate_subscripts(elements, 1) AS n FROM lists
), entries AS (
    SELECT id AS publisher_id, n::INT AS entry_no, read_id(id_json) AS company_id, listed_name
    FROM (
        SELECT *, (element -> 'id')::VARCHAR AS id_json, element ->> 'companyName' AS listed_name
        FROM unpacked
    )
)
SELECT e.*, c.name AS company_name, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(spend_hour), 0) AS spend
FROM entries e
LEFT JOIN companies c ON c.id = e.company_id
LEFT JOIN hourly_facts f ON f.publisher_id = e.publisher_id AND f.company_id = e.company_id
GROUP BY ALL
