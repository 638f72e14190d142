SELECT 'hourly_facts' AS table_name,
    (SELECT count(*) FROM (DESCRIBE hourly_facts))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM hourly_facts)
UNION ALL
SELECT 'jobs' AS table_name,
    (SELECT count(*) FROM (DESCRIBE jobs))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM jobs)
UNION ALL
SELECT 'job_groups' AS table_name,
    (SELECT count(*) FROM (DESCRIBE job_groups))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM job_groups)
UNION ALL
SELECT 'campaigns' AS table_name,
    (SELECT count(*) FROM (DESCRIBE campaigns))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM campaigns)
UNION ALL
SELECT 'companies' AS table_name,
    (SELECT count(*) FROM (DESCRIBE companies))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM companies)
UNION ALL
SELECT 'publishers' AS table_name,
    (SELECT count(*) FROM (DESCRIBE publishers))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM publishers)
UNION ALL
SELECT 'job_locations' AS table_name,
    (SELECT count(*) FROM (DESCRIBE job_locations))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM job_locations)
UNION ALL
SELECT 'applications' AS table_name,
    (SELECT count(*) FROM (DESCRIBE applications))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM applications)
UNION ALL
SELECT 'chat_threads' AS table_name,
    (SELECT count(*) FROM (DESCRIBE chat_threads))::INT AS column_count,
    count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM chat_threads)
