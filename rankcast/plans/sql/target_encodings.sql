-- Mean of all earlier finishes per driver and per team, with the overall mean for newcomers.
-- uses: clean_results
SELECT league_id, season, round, driver, team,
       coalesce(avg(finish_position) OVER (
                    PARTITION BY league_id, driver ORDER BY season, round
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                avg(finish_position) OVER ()) AS driver_target_enc,
       coalesce(avg(finish_position) FILTER (team IS NOT NULL) OVER (
                    PARTITION BY league_id, team ORDER BY season, round, driver
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                avg(finish_position) OVER ()) AS team_target_enc
FROM clean_results
WHERE dnf = 0
