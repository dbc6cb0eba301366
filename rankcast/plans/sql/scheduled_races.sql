-- The newest listing of every real race of the collected seasons.
SELECT league_id, season, round, event_name, circuit_name
FROM race_schedule
WHERE season BETWEEN 2022 AND 2025 AND round <> 0 AND is_testing IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY league_id, season, round ORDER BY event_id DESC) = 1
