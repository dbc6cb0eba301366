-- Team form, points and standing from strictly earlier races.
-- uses: clean_results
WITH team_races AS (
    SELECT league_id, season, round, team, sum(finish_position) AS places, count(*) AS cars,
           sum(points) AS points
    FROM clean_results
    WHERE team IS NOT NULL
    GROUP BY ALL
), histories AS (
    SELECT league_id, season, round, team,
           sum(places) OVER recent / sum(cars) OVER recent AS team_performance,
           coalesce(sum(points) OVER so_far, 0) AS team_points_before_race
    FROM team_races
    WINDOW recent AS (PARTITION BY league_id, team ORDER BY season, round
                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           so_far AS (PARTITION BY league_id, team, season ORDER BY round
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       rank() OVER (PARTITION BY league_id, season, round
                    ORDER BY team_points_before_race DESC)::INT AS constructor_standings_pos
FROM histories
