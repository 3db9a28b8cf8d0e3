WITH written AS (SELECT id, unnest(snippet.tags) AS tag FROM {{current_records}}),
tagged AS (
    SELECT DISTINCT id, lower(trim(tag, ' ')) AS tag FROM written WHERE trim(tag, ' ') <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM tagged)
SELECT
    a.tag AS tag_a,
    b.tag AS tag_b,
    count(*) AS videos,
    a.carriers AS videos_a,
    b.carriers AS videos_b,
    count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.carriers * b.carriers) AS lift
FROM counted AS a
JOIN counted AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers
HAVING count(*) >= 2
