-- The first ten rows of each league.
-- uses: clean_results, driver_recent_form, team_performance
SELECT league_id, season, round, driver,
       row_number() OVER (PARTITION BY league_id ORDER BY season, round, driver)::INT AS row_no,
       c.grid_position, f.driver_recent_form, t.team_performance, c.finish_position
FROM clean_results c
JOIN driver_recent_form f USING (league_id, season, round, driver)
JOIN team_performance t USING (league_id, season, round, driver)
QUALIFY row_no <= 10
