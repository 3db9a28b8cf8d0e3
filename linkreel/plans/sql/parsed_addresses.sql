-- Part: the rows of an enclosing `addressed`, with the parts and the ids of their `address`.
WITH checked AS (
    SELECT
        *,
        coalesce(
            regexp_full_match(
                address, '([\w;/?:@&=+$,.!~*''()#-]|%[0-9A-Fa-f]{2}|[^\x00-\x9F\p{Z}])*'
            )
            AND NOT regexp_matches(address, '#.*#')
            AND (
                NOT regexp_matches(address, '^[^/?#]*:')
                OR regexp_matches(address, '^[A-Za-z][A-Za-z0-9+.-]*:[^#]')
            ),
            false
        ) AS is_valid,
        regexp_extract(
            address,
            '^(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#:]*)[^/?#]*)?([^?#]*)(?:\?([^#]*))?',
            ['host', 'path', 'query']
        ) AS written
    FROM addressed
),
parts AS (
    SELECT
        * EXCLUDE (written),
        CASE WHEN is_valid THEN nullif(written.host, '') END AS host,
        CASE WHEN is_valid THEN url_decode(written.path) END AS path,
        CASE
            WHEN is_valid AND regexp_matches(written.query, '(^|&)v=')
            THEN url_decode(replace(regexp_extract(written.query, '(^|&)v=([^&]*)', 2), '+', ' '))
        END AS v_param
    FROM checked
)
SELECT
    *,
    coalesce(host = 'www.videos.example', false) AS is_watch,
    contains(address, 'vd.example/') AS is_short,
    CASE WHEN is_watch THEN v_param END AS watch_id,
    CASE WHEN is_short THEN substr(replace(path, '/', ''), 1, 11) END AS short_id
FROM parts
