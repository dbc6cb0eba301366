-- Per race, how far the archive is from one complete result per driver.
-- uses: latest_results
WITH raw AS (
    SELECT league_id, season, round, count(*) AS raw_rows,
           count(*) - count(DISTINCT result_id) AS copies,
           count(DISTINCT result_id) - count(DISTINCT abbreviation) AS superseded
    FROM race_results GROUP BY ALL
), started AS (
    SELECT league_id, season, round, abbreviation, team_name,
           if(isnan(finish_position), NULL, finish_position) AS place,
           count(*) OVER (PARTITION BY league_id, season, round, finish_position) AS holders,
           EXISTS (SELECT 1 FROM qualifying_laps l
                   WHERE l.league_id = r.league_id AND l.season = r.season AND l.round = r.round
                     AND l.driver = r.abbreviation AND l.lap_time_ms IS NOT NULL) AS timed
    FROM latest_results r
    WHERE status IS DISTINCT FROM 'Did not start'
), listed AS (
    SELECT DISTINCT league_id, season, round, true AS found FROM race_schedule
)
SELECT league_id, season, round, raw_rows, copies, superseded,
       count(abbreviation) AS starts,
       count(abbreviation) FILTER (place IS NULL) AS no_place,
       count(place) FILTER (holders > 1) AS shared_place,
       count(abbreviation) FILTER (team_name IS NULL) AS no_team,
       count(abbreviation) FILTER (NOT timed) AS no_timed_lap,
       coalesce(found, false) AS is_listed
FROM raw
LEFT JOIN started USING (league_id, season, round)
LEFT JOIN listed USING (league_id, season, round)
GROUP BY ALL
