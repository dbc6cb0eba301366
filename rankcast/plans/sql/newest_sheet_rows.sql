-- The lines of each scheduled race's newest sound sheet.
-- uses: scheduled_races, sheet_records, validate_result_files
WITH newest AS (
    SELECT league_id, season, round, max(file_id) AS file_id
    FROM validate_result_files
    WHERE verdict = 'ok'
    GROUP BY ALL
)
SELECT file_id, line_no, league_id, season, round, driver_number::INT AS driver_number,
       abbreviation, full_name, team_name, grid_position::DOUBLE AS grid_position,
       finish_position::DOUBLE AS finish_position, points::DOUBLE AS points, status, q1, q2, q3,
       event_name, circuit_name
FROM newest
JOIN scheduled_races USING (league_id, season, round)
JOIN sheet_records USING (file_id)
