-- Whether each downloaded result sheet can be loaded.
-- uses: sheet_lines, sheet_records
WITH headers AS (
    SELECT file_id,
           well_quoted AND list_bool_and(list_transform(
               ['DriverNumber', 'Abbreviation', 'FullName', 'TeamName', 'GridPosition', 'Position',
                'Points', 'Status', 'Q1', 'Q2', 'Q3'],
               lambda wanted: len(list_filter(fields, lambda f: f = wanted)) = 1)) AS sound
    FROM sheet_lines
    WHERE line_no = 1
), counts AS (
    SELECT file_id, count(*) AS data_lines,
           count(*) FILTER (
               NOT well_formed OR abbreviation IS NULL
               OR NOT regexp_full_match(driver_number, '[0-9]{1,9}')
               OR NOT regexp_full_match(grid_position, '-?[0-9]{1,9}(\.[0-9]+)?')
               OR NOT regexp_full_match(finish_position, '-?[0-9]{1,9}(\.[0-9]+)?')
               OR NOT regexp_full_match(points, '-?[0-9]{1,9}(\.[0-9]+)?')) AS bad_lines
    FROM sheet_records
    GROUP BY file_id
)
SELECT file_id, league_id, season, round,
       CASE WHEN sound IS NULL THEN 'empty'
            WHEN NOT sound THEN 'bad_header'
            WHEN c.data_lines IS NULL THEN 'no_rows'
            WHEN c.bad_lines > 0 THEN 'bad_lines'
            ELSE 'ok' END AS verdict,
       coalesce(c.data_lines, 0)::INT AS data_lines,
       CASE WHEN sound THEN coalesce(c.bad_lines, 0) END::INT AS bad_lines
FROM result_files
LEFT JOIN headers USING (file_id)
LEFT JOIN counts c USING (file_id)
