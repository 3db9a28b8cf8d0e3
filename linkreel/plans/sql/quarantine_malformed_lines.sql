SELECT
    file_name,
    line_no,
    creation_date,
    CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        ELSE 'no_id'
    END AS reason,
    line
FROM {{archive_documents}}
WHERE id IS NULL
