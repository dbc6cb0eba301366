-- When each car first completed each lap (in UTC), and in which position on the track.
SELECT league_id, season, round, driver, lap_number, min(recorded_at)::TIMESTAMP AS recorded_at,
       rank() OVER (PARTITION BY league_id, season, round, lap_number
                    ORDER BY min(recorded_at))::INT AS track_position
FROM race_laps
WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY league_id, season, round, driver, lap_number
