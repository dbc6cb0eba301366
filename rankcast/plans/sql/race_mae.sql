-- Mean absolute rank error per race and forecaster.
-- uses: rank_within_race
SELECT league_id, season, round, model, count(*) AS scored_rows,
       sum(abs_error) / count(*) AS race_mae
FROM rank_within_race
GROUP BY ALL
