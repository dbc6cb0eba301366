-- Every published result with cleaned values, before versions are resolved.
SELECT league_id, season, round, abbreviation AS driver, driver_number, full_name AS driver_name,
       team_name AS team,
       trunc(coalesce(if(isnan(grid_position), NULL, grid_position), 20))::INT AS grid_position,
       trunc(coalesce(if(isnan(finish_position), NULL, finish_position), 20))::INT AS finish_position,
       if(isnan(points), NULL, points) AS points, status, event_name, circuit_name AS circuit,
       CASE WHEN status IN ('Finished', 'Lapped', '+1 Lap', '+2 Laps', '+3 Laps', '+4 Laps', '+5 Laps')
            THEN 0 ELSE 1 END AS dnf,
       result_id, published_at
FROM race_results
