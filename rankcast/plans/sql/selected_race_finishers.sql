-- The finishers of the first race of each league's newest season.
-- uses: clean_results
WITH selected AS (
    SELECT * FROM clean_results
    QUALIFY rank() OVER (PARTITION BY league_id ORDER BY season DESC, round) = 1
)
SELECT league_id, season, round, driver,
       first_value(coalesce(event_name, circuit, concat('Round ', round))) OVER (
           PARTITION BY league_id ORDER BY driver) AS title,
       team, grid_position, finish_position
FROM selected
WHERE dnf = 0
