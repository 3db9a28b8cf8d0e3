SELECT id, kind, etag, retrieved_at, note FROM {{response_records}} WHERE is_tombstone
