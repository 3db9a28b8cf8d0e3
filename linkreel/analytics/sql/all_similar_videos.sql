-- Every pair of near duplicates, found by comparing all videos that share a word.
WITH pieces AS (
    SELECT
        id,
        snippet.channelId AS channel_id,
        unnest(regexp_split_to_array(
            lower(concat_ws(' ', snippet.title, snippet.description)), '[ \t\r\n]'
        )) AS word
    FROM {{current_records}}
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT * FROM pieces WHERE word <> '')
)
SELECT
    a.id AS video_a,
    b.id AS video_b,
    count(*) / (a.size + b.size - count(*)) AS similarity,
    coalesce(a.channel_id = b.channel_id, false) AS same_channel
FROM words AS a
JOIN words AS b ON a.word = b.word AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size, a.channel_id, b.channel_id
HAVING similarity >= 0.8
