-- One cleaned row per starter, with the id of the result it came from.
-- uses: cleaned_versions
SELECT * EXCLUDE (published_at)
FROM cleaned_versions
QUALIFY row_number() OVER (PARTITION BY league_id, season, round, driver ORDER BY result_id DESC) = 1
    AND status IS DISTINCT FROM 'Did not start'
