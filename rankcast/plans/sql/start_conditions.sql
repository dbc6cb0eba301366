-- Each test row's segment under each of the four factors that the models know nothing about.
-- uses: design_matrix, clean_results, collect_weather
WITH timed AS (
    SELECT * FROM race_laps WHERE lap_number IS NOT NULL AND lap_time_ms IS NOT NULL
), slowest AS (
    SELECT league_id, season, round, max(lap_median) AS slowest_lap
    FROM (SELECT league_id, season, round, lap_number, median(lap_time_ms) AS lap_median
          FROM timed GROUP BY ALL)
    GROUP BY ALL
), usual AS (
    SELECT league_id, season, round, median(lap_time_ms) AS usual_lap FROM timed GROUP BY ALL
)
SELECT league_id, season, round, driver,
       CASE WHEN EXISTS (SELECT 1 FROM clean_results AS past
                         WHERE past.league_id = own.league_id AND past.driver = own.driver
                           AND past.season < 2025)
            THEN 'experienced' ELSE 'rookie' END AS experience,
       CASE is_wet_race WHEN 1 THEN 'wet' WHEN 0 THEN 'dry' ELSE 'unknown' END AS weather,
       coalesce(circuit, 'unknown') AS circuit,
       CASE WHEN usual_lap IS NULL THEN 'unknown'
            WHEN slowest_lap > 1.25 * usual_lap THEN 'slowed' ELSE 'normal' END AS safety_car
FROM design_matrix AS own
JOIN clean_results USING (league_id, season, round, driver)
LEFT JOIN collect_weather USING (league_id, season, round)
LEFT JOIN slowest USING (league_id, season, round)
LEFT JOIN usual USING (league_id, season, round)
WHERE split = 'test'
