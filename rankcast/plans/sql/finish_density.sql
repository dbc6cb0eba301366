-- Gaussian kernel density of the finishing positions at 200 points.
-- uses: clean_results
WITH extent AS (
    SELECT min(finish_position) AS lo, max(finish_position) AS hi, count(*) AS n,
           stddev_samp(finish_position) * pow(count(*), -0.2) AS h
    FROM clean_results
    HAVING count(DISTINCT finish_position) > 1
), points AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM extent)
), curve AS (
    SELECT *,
           (SELECT avg(exp(-pow((x - finish_position) / h, 2) / 2)) FROM clean_results)
               / (h * sqrt(2 * pi())) AS density
    FROM points
)
SELECT point, x, density, density * n * (hi - lo) / 20 AS height FROM curve
