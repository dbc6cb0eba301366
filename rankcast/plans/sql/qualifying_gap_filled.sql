-- Each starter's gap to pole, or else the median gap of the race.
-- uses: clean_results, collect_qualifying
SELECT league_id, season, round, driver,
       coalesce(q.gap_to_pole, median(q.gap_to_pole) OVER race) AS gap_to_pole,
       q.gap_to_pole IS NULL AND count(q.gap_to_pole) OVER race > 0 AS was_filled
FROM clean_results LEFT JOIN collect_qualifying q USING (league_id, season, round, driver)
WINDOW race AS (PARTITION BY league_id, season, round)
