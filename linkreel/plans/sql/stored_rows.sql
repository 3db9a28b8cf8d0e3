-- Part: the rows of both stores.
SELECT 'primary' AS store, * FROM primary_snippets
UNION ALL BY NAME
SELECT 'complementary' AS store, * FROM complementary_snippets
