-- Places gained, and their mean over the previous five starts.
-- uses: clean_results
SELECT league_id, season, round, driver, grid_position - finish_position AS position_gain,
       avg(grid_position - finish_position) OVER (
           PARTITION BY league_id, driver ORDER BY season, round
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS avg_position_gain
FROM clean_results
