-- Each forecaster's signed rank errors in thirty equal-width bins.
-- uses: rank_within_race
WITH extent AS (
    SELECT model,
           min(rank_error) - CASE WHEN count(DISTINCT rank_error) = 1 THEN 0.5 ELSE 0 END AS lo,
           max(rank_error) + CASE WHEN count(DISTINCT rank_error) = 1 THEN 0.5 ELSE 0 END AS hi
    FROM rank_within_race
    GROUP BY model
), bins AS (
    SELECT *, unnest(range(1, 31))::INT AS bin FROM extent
)
SELECT model, bin, lo + (bin - 1) * (hi - lo)::DOUBLE / 30 AS bin_start,
       lo + bin * (hi - lo)::DOUBLE / 30 AS bin_end,
       count(*) FILTER (30 * (rank_error - lo) >= (bin - 1) * (hi - lo)
                        AND (30 * (rank_error - lo) < bin * (hi - lo) OR bin = 30)) AS row_count
FROM bins JOIN rank_within_race USING (model)
GROUP BY model, bin, lo, hi
