-- Each league's races with the order of their seasons and rounds.
-- uses: clean_results
SELECT league_id, season, round, count(*) AS starts,
       dense_rank() OVER (PARTITION BY league_id ORDER BY season DESC)::INT AS season_order,
       row_number() OVER (PARTITION BY league_id, season ORDER BY round)::INT AS round_order
FROM clean_results
GROUP BY league_id, season, round
