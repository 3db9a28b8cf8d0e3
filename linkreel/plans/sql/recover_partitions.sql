SELECT creation_date, count(*) AS records FROM {{register_external_table}} GROUP BY creation_date
