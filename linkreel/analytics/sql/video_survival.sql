WITH records AS (
    SELECT id, retrieved_at, snippet IS NULL AS is_tombstone, snippet.categoryId AS category_id
    FROM {{stored_rows}}
    UNION ALL
    SELECT id, retrieved_at, is_tombstone, document ->> '$.snippet.categoryId'
    FROM {{archive_documents}}
),
hits AS (
    SELECT * FROM records WHERE id IS NOT NULL AND retrieved_at IS NOT NULL AND NOT is_tombstone
),
starts AS (
    SELECT DISTINCT ON (id) id, retrieved_at AS started, category_id
    FROM hits
    ORDER BY retrieved_at, category_id DESC NULLS LAST
),
losses AS (
    SELECT *, (
        SELECT min(retrieved_at) FROM records
        WHERE records.id = starts.id AND is_tombstone AND retrieved_at > started
    ) AS gone
    FROM starts
),
ends AS (
    SELECT *, (
        SELECT max(retrieved_at) FROM hits
        WHERE hits.id = losses.id AND (gone IS NULL OR retrieved_at < gone)
    ) AS last_seen
    FROM losses
),
counts AS (
    SELECT
        category_id,
        (
            (epoch_us(last_seen) + epoch_us(coalesce(gone, last_seen)) - 2 * epoch_us(started))
            // (2 * 86400000000)
        )::INTEGER AS days,
        count(gone) AS lost,
        count(*) - count(gone) AS censored
    FROM ends
    GROUP BY ALL
),
risks AS (
    SELECT
        category_id,
        days,
        (sum(lost + censored) OVER (PARTITION BY category_id ORDER BY days DESC))::BIGINT AS at_risk,
        lost,
        censored
    FROM counts
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY category_id ORDER BY days) AS survival
FROM risks
