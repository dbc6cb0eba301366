-- Raw results as collected from the downloaded sheets.
-- uses: newest_sheet_rows
SELECT * EXCLUDE (file_id, line_no) FROM newest_sheet_rows
