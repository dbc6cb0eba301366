-- Rows per league after each step from the archive to the design matrix.
-- uses: clean_results, design_matrix
WITH steps (league_id, season, step) AS (
    SELECT league_id, season, 'raw' FROM race_results
    UNION ALL
    SELECT league_id, season, CASE dnf WHEN 1 THEN 'dnf' ELSE 'finisher' END FROM clean_results
    UNION ALL
    SELECT league_id, season, 'complete' FROM design_matrix
)
SELECT league_id,
       count(*) FILTER (step = 'raw') AS raw_rows,
       count(*) FILTER (step IN ('dnf', 'finisher')) AS cleaned_rows,
       count(*) FILTER (step = 'dnf') AS dnf_rows,
       count(*) FILTER (step = 'finisher') AS finisher_rows,
       dnf_rows / nullif(cleaned_rows, 0) AS dnf_rate,
       count(*) FILTER (step = 'complete') AS complete_rows,
       count(*) FILTER (step = 'complete' AND season BETWEEN 2022 AND 2024) AS train_rows,
       count(*) FILTER (step = 'complete' AND season = 2025) AS test_rows
FROM steps
GROUP BY league_id
