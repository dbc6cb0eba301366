-- The four forecasters' scores side by side.
-- uses: current_forecasts
SELECT league_id, season, round, driver,
       max(score) FILTER (model = 'form') AS score_form,
       max(score) FILTER (model = 'pace') AS score_pace,
       max(score) FILTER (model = 'market') AS score_market,
       max(score) FILTER (model = 'panel') AS score_panel,
       count(*)::INT AS models
FROM current_forecasts
WHERE model IN ('form', 'pace', 'market', 'panel')
GROUP BY ALL
