-- Exponentially weighted mean of all earlier finishes.
-- uses: clean_results
WITH histories AS (
    SELECT league_id, season, round, driver, finish_position,
           list_reverse(list(finish_position) OVER (
               PARTITION BY league_id, driver ORDER BY season, round
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier
    FROM clean_results
)
SELECT * EXCLUDE (earlier),
       list_sum(list_transform(earlier, lambda x, i: x * pow(2 / 3, i - 1)))
           / list_sum(list_transform(earlier, lambda x, i: pow(2 / 3, i - 1))) AS weighted_finish_form
FROM histories
