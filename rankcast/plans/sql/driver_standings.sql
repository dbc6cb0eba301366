-- Championship points and standing before each race.
-- uses: clean_results
WITH totals AS (
    SELECT league_id, season, round, driver,
           CASE WHEN lag(points) OVER so_far IS NULL THEN 0
                ELSE sum(points) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           END AS driver_points_before_race
    FROM clean_results
    WINDOW so_far AS (PARTITION BY league_id, driver, season ORDER BY round)
)
SELECT *,
       rank() OVER (PARTITION BY league_id, season, round
                    ORDER BY driver_points_before_race DESC)::INT AS driver_standings_pos
FROM totals
