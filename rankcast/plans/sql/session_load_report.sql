-- What arrived for each scheduled race.
-- uses: scheduled_races, validate_result_files
WITH f AS (
    SELECT league_id, season, round, count(*) AS n, bool_or(verdict = 'ok') AS ok
    FROM validate_result_files GROUP BY ALL
), l AS (
    SELECT league_id, season, round, count(*) AS n,
           bool_or(driver IS NOT NULL AND lap_time_ms IS NOT NULL) AS ok
    FROM qualifying_laps GROUP BY ALL
), w AS (
    SELECT league_id, season, round, count(*) AS n FROM weather_samples GROUP BY ALL
), a AS (
    SELECT league_id, season, round, count(*) AS n FROM race_results GROUP BY ALL
)
SELECT league_id, season, round,
       coalesce(f.n, 0) AS files, coalesce(l.n, 0) AS laps, coalesce(w.n, 0) AS samples,
       CASE WHEN f.ok THEN 'loaded' WHEN f.n > 0 THEN 'failed' WHEN a.n > 0 THEN 'archived'
            ELSE 'absent' END AS results_state,
       CASE WHEN l.ok THEN 'loaded' WHEN l.n > 0 THEN 'failed' ELSE 'absent' END AS qualifying_state,
       CASE WHEN w.n > 0 THEN 'loaded' ELSE 'absent' END AS weather_state
FROM scheduled_races
LEFT JOIN f USING (league_id, season, round)
LEFT JOIN l USING (league_id, season, round)
LEFT JOIN w USING (league_id, season, round)
LEFT JOIN a USING (league_id, season, round)
