WITH judged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY store, id) AS occurrence,
        count(DISTINCT store) OVER (PARTITION BY id) AS stores
    FROM {{stored_rows}}
),
counted AS (
    SELECT
        store,
        count(creation_date) AS checked,
        count(creation_date) FILTER (id IS NULL) AS null_id,
        count(creation_date) FILTER (retrieved_at IS NULL) AS null_retrieved_at,
        count(id) FILTER (occurrence > 1) AS repeated_id,
        count(id) FILTER (stores > 1) AS in_other_store,
        count(snippet) FILTER (coalesce(snippet.title, '') = '') AS no_title,
        count(*) FILTER (snippet.publishedAt > retrieved_at) AS published_after_retrieval,
        count(*) FILTER (retrieved_at::DATE <> creation_date::DATE) AS filed_on_other_day
    FROM (SELECT unnest(['primary', 'complementary']) AS store)
    LEFT JOIN judged USING (store)
    GROUP BY store
)
SELECT store, rule, checked, violations
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (store, checked)) INTO NAME rule VALUE violations)
