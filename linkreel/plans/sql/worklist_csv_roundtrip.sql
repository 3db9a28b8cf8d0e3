SELECT * FROM {{primary_worklist}}
