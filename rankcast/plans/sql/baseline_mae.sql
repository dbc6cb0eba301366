-- Test error of the two naive predictors.
-- uses: design_matrix
SELECT 'baseline_grid' AS model, count(*) AS test_rows,
       avg(abs(grid_position - finish_position)) AS mae
FROM design_matrix WHERE split = 'test'
UNION ALL
SELECT 'baseline_form', count(*), avg(abs(weighted_finish_form - finish_position))
FROM design_matrix WHERE split = 'test'
