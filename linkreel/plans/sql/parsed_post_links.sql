-- Part: every link in a post with its parts.
WITH addressed AS (SELECT *, url AS address FROM {{unnest_post_urls}})
SELECT * FROM {{parsed_addresses}}
