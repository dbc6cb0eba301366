-- Mean margin to the own team's average over the previous five starts.
-- uses: clean_results
WITH margins AS (
    SELECT *,
           finish_position - avg(finish_position) FILTER (team IS NOT NULL) OVER (
               PARTITION BY league_id, season, round, team) AS margin
    FROM clean_results
)
SELECT league_id, season, round, driver,
       avg(margin) OVER (PARTITION BY league_id, driver ORDER BY season, round
                         ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS teammate_delta
FROM margins
