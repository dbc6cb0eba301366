-- Wet flag and mean air temperature of the scheduled races.
-- uses: scheduled_races, session_weather
SELECT league_id, season, round, is_wet_race, air_temp
FROM session_weather SEMI JOIN scheduled_races USING (league_id, season, round)
