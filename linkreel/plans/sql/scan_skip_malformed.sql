SELECT file_name, line_no, id, is_tombstone FROM {{archive_documents}} WHERE id IS NOT NULL
