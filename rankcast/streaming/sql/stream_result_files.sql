-- The collected results with the sheet that each came from.
-- uses: newest_sheet_rows
SELECT * EXCLUDE (line_no) FROM newest_sheet_rows
