-- The resilient lookup, but for the key that succeeded, which may be any accepted one.
WITH requests AS {{primary_worklist}}
SELECT
    video_id,
    body,
    len([fault FOR fault IN faults IF fault = '503'])::INTEGER AS outage_retries,
    len([fault FOR fault IN faults IF fault = 'reset'])::INTEGER AS reset_retries,
    30 * outage_retries + 60 * reset_retries AS wait_seconds
FROM {{replayed_answers}}
