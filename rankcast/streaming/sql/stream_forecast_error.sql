-- Each forecaster's error per league and season.
-- uses: scored_forecasts
SELECT league_id, season, model, count(*) AS scored_rows, avg(score - finish_position) AS mean_error,
       avg(abs(score - finish_position)) AS raw_mae,
       avg(abs(grid_position - finish_position)) AS grid_mae
FROM scored_forecasts
GROUP BY ALL
