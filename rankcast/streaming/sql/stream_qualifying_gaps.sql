-- Best laps, gaps and provisional order of every qualifying session.
-- uses: session_gaps
SELECT *,
       CASE WHEN best_lap_ms IS NOT NULL THEN rank() OVER (
           PARTITION BY league_id, season, round ORDER BY best_lap_ms NULLS LAST)
       END::INT AS provisional_pos
FROM session_gaps
