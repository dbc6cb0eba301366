-- How far the row-ordered team features are from their point-in-time forms.
-- uses: team_performance, constructor_standings, team_features_point_in_time
-- uses: target_encodings, target_encodings_point_in_time
WITH compared (season, feature, a, b) AS (
    SELECT season, 'team_performance', r.team_performance, p.team_performance
    FROM team_performance r JOIN team_features_point_in_time p USING (league_id, season, round, team)
    UNION ALL
    SELECT season, 'team_points_before_race', r.team_points_before_race, p.team_points_before_race
    FROM constructor_standings r
    JOIN team_features_point_in_time p USING (league_id, season, round, team)
    UNION ALL
    SELECT season, 'constructor_standings_pos', r.constructor_standings_pos, p.constructor_standings_pos
    FROM constructor_standings r
    JOIN team_features_point_in_time p USING (league_id, season, round, team)
    UNION ALL
    SELECT season, 'team_target_enc', r.team_target_enc, p.team_target_enc
    FROM target_encodings r
    JOIN target_encodings_point_in_time p USING (league_id, season, round, driver)
    WHERE team IS NOT NULL
)
SELECT season, feature, count(*) AS compared_rows,
       count(*) FILTER ((a IS NULL) <> (b IS NULL) OR abs(a - b) > 1e-9) AS differing_rows,
       avg(abs(a - b)) AS mean_abs_diff, max(abs(a - b)) AS max_abs_diff
FROM compared
GROUP BY ALL
