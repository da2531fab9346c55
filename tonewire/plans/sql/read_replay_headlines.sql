SELECT file_id, line_no, text AS headline FROM ({{csv_records}}) WHERE text IS NOT NULL
