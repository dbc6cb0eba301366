-- The raw archive with NaN and empty text as null.
SELECT result_id, league_id, season, round, driver_number,
       nullif(abbreviation, '') AS abbreviation, nullif(full_name, '') AS full_name,
       nullif(team_name, '') AS team_name,
       if(isnan(grid_position), NULL, grid_position) AS grid_position,
       if(isnan(finish_position), NULL, finish_position) AS finish_position,
       if(isnan(points), NULL, points) AS points, nullif(status, '') AS status,
       nullif(q1, '') AS q1, nullif(q2, '') AS q2, nullif(q3, '') AS q3,
       nullif(event_name, '') AS event_name, nullif(circuit_name, '') AS circuit_name
FROM race_results
