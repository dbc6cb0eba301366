-- Number and mean finish of earlier visits to the same circuit.
-- uses: clean_results
SELECT league_id, season, round, driver, circuit, count(circuit) OVER earlier AS visits,
       avg(finish_position) FILTER (circuit IS NOT NULL) OVER earlier AS circuit_avg_finish
FROM clean_results
WINDOW earlier AS (PARTITION BY league_id, driver, circuit ORDER BY season, round
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
