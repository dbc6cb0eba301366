-- The newest forecast per race, driver and model, unless it has no score.
SELECT league_id, season, round, driver, model, score
FROM forecast_log
QUALIFY row_number() OVER (
        PARTITION BY league_id, season, round, driver, model ORDER BY forecast_id DESC) = 1
    AND NOT isnan(score)
