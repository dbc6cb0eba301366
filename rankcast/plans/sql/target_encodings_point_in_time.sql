-- Driver and team encodings, and their fill value, from strictly earlier races.
-- uses: clean_results
WITH priors AS (
    SELECT *,
           coalesce(avg(finish_position) OVER (
               PARTITION BY league_id ORDER BY season, round
               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 10.5) AS prior_mean
    FROM clean_results
    WHERE dnf = 0
)
SELECT league_id, season, round, driver, prior_mean,
       coalesce(avg(finish_position) OVER (
           PARTITION BY league_id, driver ORDER BY season, round
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), prior_mean) AS driver_target_enc,
       coalesce(avg(finish_position) FILTER (team IS NOT NULL) OVER (
           PARTITION BY league_id, team ORDER BY season, round
           GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), prior_mean) AS team_target_enc,
       coalesce(avg(finish_position) OVER (
           PARTITION BY league_id, driver, season ORDER BY round
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), prior_mean) AS intra_season_form
FROM priors
