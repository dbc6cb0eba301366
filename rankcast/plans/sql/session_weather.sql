-- The weather of every race with readings, scheduled or not.
SELECT league_id, season, round, count(*) AS samples,
       coalesce(bool_or(rainfall), false)::INT AS is_wet_race,
       min(sampled_at) FILTER (rainfall) AS first_rain_at,
       avg(air_temp) FILTER (NOT isnan(air_temp)) AS air_temp
FROM weather_samples
GROUP BY league_id, season, round
