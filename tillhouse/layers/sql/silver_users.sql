SELECT * EXCLUDE (change_id, changed_at) FROM cleaned_user_rows WHERE change_id IS NULL
