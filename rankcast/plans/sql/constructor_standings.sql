-- The team's running points, counted row by row, and their rank among the race's starts.
-- uses: clean_results
WITH totals AS (
    SELECT league_id, season, round, driver, team,
           CASE WHEN team IS NULL THEN NULL
                WHEN lag(points) OVER so_far IS NULL THEN 0
                ELSE sum(points) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           END AS team_points_before_race
    FROM clean_results
    WINDOW so_far AS (PARTITION BY league_id, team, season ORDER BY round, driver)
)
SELECT *,
       CASE WHEN team IS NOT NULL THEN rank() OVER (
           PARTITION BY league_id, season, round ORDER BY team_points_before_race DESC NULLS LAST)
       END::INT AS constructor_standings_pos
FROM totals
