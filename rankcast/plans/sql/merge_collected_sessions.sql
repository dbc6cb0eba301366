-- The archive after every collected race has replaced its archived rows.
-- uses: latest_results, newest_sheet_rows
SELECT * EXCLUDE (file_id, line_no), 'collected' AS origin
FROM newest_sheet_rows
QUALIFY row_number() OVER (PARTITION BY file_id, abbreviation ORDER BY line_no DESC) = 1
UNION ALL
SELECT league_id, season, round, driver_number, abbreviation, full_name, team_name,
       if(isnan(grid_position), NULL, grid_position), if(isnan(finish_position), NULL, finish_position),
       if(isnan(points), NULL, points), status, q1, q2, q3, event_name, circuit_name, 'archive'
FROM latest_results ANTI JOIN newest_sheet_rows USING (league_id, season, round)
