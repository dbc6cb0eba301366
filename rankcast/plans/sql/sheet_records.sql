-- The data lines of every result sheet, with their fields found by header name.
-- uses: sheet_lines
SELECT d.file_id, d.line_no,
       d.well_quoted AND len(d.fields) = len(h.fields) AS well_formed,
       d.fields[list_position(h.fields, 'DriverNumber')] AS driver_number,
       d.fields[list_position(h.fields, 'Abbreviation')] AS abbreviation,
       d.fields[list_position(h.fields, 'FullName')] AS full_name,
       d.fields[list_position(h.fields, 'TeamName')] AS team_name,
       d.fields[list_position(h.fields, 'GridPosition')] AS grid_position,
       d.fields[list_position(h.fields, 'Position')] AS finish_position,
       d.fields[list_position(h.fields, 'Points')] AS points,
       d.fields[list_position(h.fields, 'Status')] AS status,
       d.fields[list_position(h.fields, 'Q1')] AS q1,
       d.fields[list_position(h.fields, 'Q2')] AS q2,
       d.fields[list_position(h.fields, 'Q3')] AS q3
FROM sheet_lines d
JOIN sheet_lines h ON h.file_id = d.file_id AND h.line_no = 1
WHERE d.line_no > 1
