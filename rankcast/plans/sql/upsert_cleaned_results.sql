-- How the results published from July 2025 on change the cleaned table.
-- uses: cleaned_versions, current_starts
WITH earlier AS (
    SELECT * EXCLUDE (published_at)
    FROM cleaned_versions
    WHERE published_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (
            PARTITION BY league_id, season, round, driver ORDER BY result_id DESC) = 1
        AND status IS DISTINCT FROM 'Did not start'
), actions AS (
    SELECT c.*,
           CASE WHEN e.result_id IS NULL THEN 'inserted'
                WHEN e.result_id <> c.result_id THEN 'updated' ELSE 'kept' END AS merge_action
    FROM current_starts c LEFT JOIN earlier e USING (league_id, season, round, driver)
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN current_starts USING (league_id, season, round, driver)
)
SELECT league_id, season, round, driver, merge_action, result_id, team, grid_position,
       finish_position, points, status, dnf
FROM actions
