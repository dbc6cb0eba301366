-- Share of the previous five starts that were not finished.
-- uses: clean_results
SELECT league_id, season, round, driver, dnf,
       avg(dnf) OVER (PARTITION BY league_id, driver ORDER BY season, round
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS dnf_rate_last5
FROM clean_results
