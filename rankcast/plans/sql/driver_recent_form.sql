-- Mean finish over the previous five starts.
-- uses: clean_results
SELECT league_id, season, round, driver, finish_position,
       avg(finish_position) OVER (PARTITION BY league_id, driver ORDER BY season, round
                                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_recent_form
FROM clean_results
