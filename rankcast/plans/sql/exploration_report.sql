-- Every value on the exploratory charts.
-- uses: clean_results, finish_histogram, finish_density, feature_correlations, grid_finish_trend
SELECT 'histogram' AS chart, bin::VARCHAR AS item, row_count::DOUBLE AS amount FROM finish_histogram
UNION ALL
SELECT 'mean', 'finish_position', avg(finish_position) FROM clean_results
UNION ALL
SELECT 'density', point::VARCHAR, height FROM finish_density
UNION ALL
SELECT 'correlation', column_a || '|' || column_b, correlation FROM feature_correlations
UNION ALL
SELECT 'trend', point::VARCHAR, fitted_finish FROM grid_finish_trend
UNION ALL
SELECT 'scatter', concat(grid_position, '|', finish_position), count(*)
FROM clean_results GROUP BY grid_position, finish_position
