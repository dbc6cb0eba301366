-- The base features ordered by their correlation with the label.
-- uses: feature_correlations
SELECT column_b AS feature, pair_rows, correlation,
       row_number() OVER (ORDER BY correlation NULLS LAST, column_b)::INT AS place
FROM feature_correlations
WHERE column_a = 'finish_position'
