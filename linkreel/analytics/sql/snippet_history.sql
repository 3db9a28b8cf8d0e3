WITH states AS (
    SELECT
        id,
        retrieved_at,
        snippet IS NULL AS is_tombstone,
        snippet.title AS title,
        snippet.channelTitle AS channel_title,
        snippet.categoryId AS category_id
    FROM {{retrievals}}
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY retrieved_at) - row_number() OVER (
            PARTITION BY id, is_tombstone, title, channel_title, category_id ORDER BY retrieved_at
        ) AS island
    FROM states
),
versions AS (
    SELECT
        id, island, is_tombstone, title, channel_title, category_id,
        min(retrieved_at) AS valid_from,
        count(*) AS retrievals
    FROM islands
    GROUP BY ALL
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    is_tombstone, title, channel_title, category_id, retrievals
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
