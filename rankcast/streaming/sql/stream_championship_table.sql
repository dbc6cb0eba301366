-- Points and standings in every league and season.
-- uses: clean_results
WITH totals AS (
    SELECT league_id, season, driver, count(*) AS starts, coalesce(sum(points), 0) AS points
    FROM clean_results
    GROUP BY league_id, season, driver
)
SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY points DESC)::INT AS standing
FROM totals
