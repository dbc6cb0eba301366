-- The form that each driver takes into their next race.
-- uses: clean_results
WITH aged AS (
    SELECT *,
           row_number() OVER (PARTITION BY league_id, driver ORDER BY season DESC, round DESC) - 1 AS age
    FROM clean_results
)
SELECT league_id, driver, count(*) AS starts, arg_min(season, age) AS last_season,
       arg_min(round, age) AS last_round,
       avg(finish_position) FILTER (age < 5) AS driver_recent_form,
       avg(dnf) FILTER (age < 5) AS dnf_rate_last5,
       avg(grid_position - finish_position) FILTER (age < 5) AS avg_position_gain,
       sum(finish_position * pow(2 / 3, age)) / sum(pow(2 / 3, age)) AS weighted_finish_form
FROM aged
GROUP BY league_id, driver
