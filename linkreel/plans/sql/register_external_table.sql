SELECT id, etag, snippet.title AS title, creation_date
FROM complementary_snippets
WHERE id IS NOT NULL
