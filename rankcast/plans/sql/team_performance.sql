-- Mean finish over the team's previous three rows in driver-first order.
-- uses: clean_results
SELECT league_id, season, round, driver, team, finish_position,
       avg(finish_position) FILTER (team IS NOT NULL) OVER (
           PARTITION BY league_id, team ORDER BY driver, season, round
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_performance
FROM clean_results
