-- Every change's values as one-line text.
SELECT change_id, replace(replace(regexp_replace(field_value, '--- ?', '', 'g'), chr(10), '; '), '''' || ';', '') AS new_value, replace(replace(regexp_replace(previous_field_value, '--- ?', '', 'g'), chr(10), '; '), '''' || ';', '') AS previous_value
FROM field_changes
