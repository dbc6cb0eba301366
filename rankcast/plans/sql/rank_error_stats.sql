-- Bias and spread of each forecaster's ranked predictions per season.
-- uses: rank_within_race
SELECT season, model, count(*) AS scored_rows, avg(rank_error) AS mean_error,
       stddev_pop(rank_error) AS std_error, avg(abs_error) AS ranked_mae
FROM rank_within_race
GROUP BY ALL
