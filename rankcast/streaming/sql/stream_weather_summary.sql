-- The weather of every race with readings.
-- uses: session_weather
SELECT * FROM session_weather
