-- Mean margin to the field's average over the previous five starts.
-- uses: clean_results
WITH margins AS (
    SELECT *,
           finish_position - avg(finish_position) OVER (PARTITION BY league_id, season, round) AS margin
    FROM clean_results
)
SELECT league_id, season, round, driver,
       avg(margin) OVER (PARTITION BY league_id, driver ORDER BY season, round
                         ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS driver_vs_field
FROM margins
