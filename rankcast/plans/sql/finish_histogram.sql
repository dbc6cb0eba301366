-- Finishing positions in twenty equal-width bins.
-- uses: clean_results
WITH extent AS (
    SELECT min(finish_position) - CASE WHEN count(DISTINCT finish_position) = 1 THEN 0.5 ELSE 0 END AS lo,
           max(finish_position) + CASE WHEN count(DISTINCT finish_position) = 1 THEN 0.5 ELSE 0 END AS hi,
           avg(finish_position) AS mean_finish
    FROM clean_results
    HAVING count(*) > 0
), bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin FROM extent
)
SELECT bin, lo + (bin - 1) * (hi - lo)::DOUBLE / 20 AS bin_start,
       lo + bin * (hi - lo)::DOUBLE / 20 AS bin_end,
       (SELECT count(*) FROM clean_results
        WHERE 20 * (finish_position - lo) >= (bin - 1) * (hi - lo)
          AND (20 * (finish_position - lo) < bin * (hi - lo) OR bin = 20)) AS row_count,
       mean_finish
FROM bins
