-- Part: the records that the ids of an enclosing `requests` lead to.
WITH answers AS {{replayed_answers}}
SELECT * FROM {{answer_records}}
