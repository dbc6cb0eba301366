-- Pearson correlation of each pair among the base features and the label.
-- uses: feature_values
SELECT a.feature AS column_a, b.feature AS column_b, count(a.amount + b.amount) AS pair_rows,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS correlation
FROM feature_values a JOIN feature_values b USING (league_id, season, round, driver)
WHERE a.position > b.position
GROUP BY ALL
