-- The forecasters ordered by their error in each season.
-- uses: scored_forecasts
WITH errors AS (
    SELECT season, model, count(*) AS scored_rows, avg(abs(score - finish_position)) AS raw_mae,
           avg(abs(predicted_position - finish_position)) AS ranked_mae,
           avg(abs(grid_position - finish_position)) AS grid_mae
    FROM scored_forecasts
    GROUP BY ALL
)
SELECT *, 100 * (raw_mae / nullif(grid_mae, 0) - 1) AS change_pct,
       row_number() OVER (PARTITION BY season ORDER BY round(raw_mae, 9), model)::INT AS place,
       place = 1 AS is_best
FROM errors
