-- The training rows cut into five consecutive blocks.
-- uses: design_matrix
SELECT league_id, season, round, driver, row_number() OVER in_order - 1 AS row_index,
       (ntile(5) OVER in_order - 1)::INT AS fold
FROM design_matrix
WHERE weight IS NOT NULL
WINDOW in_order AS (ORDER BY season, round, league_id, driver)
