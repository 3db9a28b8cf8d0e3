-- Part: every row of the link table with the parts of its target.
WITH addressed AS (SELECT *, validated_url AS address FROM validated_links)
SELECT * FROM {{parsed_addresses}}
