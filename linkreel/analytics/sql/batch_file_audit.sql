SELECT
    creation_date,
    file_name,
    try_cast(regexp_extract(file_name, '-([0-9]{1,18})\.json\.bz2$', 1) AS BIGINT) AS requested,
    count(*) AS line_count,
    count(id) AS records,
    count(DISTINCT id) AS ids,
    count(id) FILTER (is_tombstone) AS tombstones,
    CASE
        WHEN requested IS NULL THEN 'no_count'
        WHEN records = requested THEN 'match'
        WHEN records < requested THEN 'short'
        ELSE 'extra'
    END AS status
FROM {{archive_documents}}
GROUP BY creation_date, file_name
