-- The least-squares line of finish on grid at 100 points.
-- uses: clean_results
WITH line AS (
    SELECT nullif(regr_slope(finish_position, grid_position), 'NaN'::DOUBLE) AS slope,
           nullif(regr_intercept(finish_position, grid_position), 'NaN'::DOUBLE) AS intercept
    FROM clean_results
)
SELECT point, 1 + 19 * point / 99 AS grid_value, intercept + slope * grid_value AS fitted_finish,
       slope, intercept
FROM (SELECT *, unnest(range(100))::INT AS point FROM line)
