-- Best lap and gap to pole in every qualifying session, scheduled or not.
WITH best AS (
    SELECT league_id, season, round, driver, min(lap_time_ms) AS best_lap_ms
    FROM qualifying_laps
    WHERE driver IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (best_lap_ms - min(best_lap_ms) OVER (PARTITION BY league_id, season, round)) / 1000
           AS gap_to_pole
FROM best
