-- Change times as text and parsed back.
SELECT change_id, strftime(updated_at, '%Y-%m-%d') AS updated_day,
  coalesce(strftime(scheduled_at, '%Y-%m-%d %H:%M'), '') AS scheduled_text,
  strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS added_text,
  strptime(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS added_parsed
FROM field_changes
