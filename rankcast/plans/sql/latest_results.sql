-- The newest published result per race and driver.
SELECT *
FROM race_results
QUALIFY row_number() OVER (
    PARTITION BY league_id, season, round, abbreviation ORDER BY result_id DESC) = 1
