WITH requests AS {{primary_worklist}}
SELECT * FROM {{request_counts}}
