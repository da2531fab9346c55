SELECT * FROM ({{csv_records}}) WHERE text IS NOT NULL AND label IS NOT NULL
