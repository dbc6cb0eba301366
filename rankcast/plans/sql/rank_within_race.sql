-- Each model's finishing order per race, with every driver's error.
-- uses: scored_forecasts
SELECT league_id, season, round, driver, model, score, least(greatest(score, 1), 20) AS clipped_score,
       predicted_position, finish_position, predicted_position - finish_position AS rank_error,
       abs(rank_error) AS abs_error
FROM scored_forecasts
