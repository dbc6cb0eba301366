-- Forecasts of finishers, with the result and their place in the model's order.
-- uses: current_forecasts, clean_results
SELECT f.*, grid_position, finish_position,
       row_number() OVER (PARTITION BY league_id, season, round, model
                          ORDER BY score, driver)::INT AS predicted_position
FROM current_forecasts f JOIN clean_results USING (league_id, season, round, driver)
WHERE dnf = 0
