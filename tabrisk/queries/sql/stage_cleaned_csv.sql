SELECT * REPLACE (nullif(id, '') AS id, nullif(note, '') AS note) FROM cleaned_loans
