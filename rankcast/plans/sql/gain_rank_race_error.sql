-- Error per test race of the order predicted from the grid and recent places gained.
-- uses: clean_results, avg_position_gain
WITH ranked AS (
    SELECT league_id, season, round, grid_position, finish_position,
           row_number() OVER (PARTITION BY league_id, season, round
                              ORDER BY round(grid_position - g.avg_position_gain, 9), driver) AS place
    FROM clean_results JOIN avg_position_gain g USING (league_id, season, round, driver)
    WHERE season = 2025 AND dnf = 0 AND g.avg_position_gain IS NOT NULL
)
SELECT league_id, season, round, count(*) AS scored_rows,
       avg(abs(place - finish_position)) AS race_mae,
       avg(abs(grid_position - finish_position)) AS grid_mae
FROM ranked
GROUP BY ALL
