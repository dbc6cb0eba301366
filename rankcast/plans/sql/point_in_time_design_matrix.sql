-- The extended design matrix with the leak-free forms of the team features and encodings.
-- uses: build_feature_table, team_features_point_in_time, target_encodings_point_in_time
WITH among_starters AS (
    SELECT league_id, season, round, driver,
           CASE WHEN count(DISTINCT gap_to_pole) OVER race < 2 THEN 0
                ELSE (gap_to_pole - avg(gap_to_pole) OVER race) / stddev_samp(gap_to_pole) OVER race
           END AS gap_to_pole_norm
    FROM build_feature_table
    WINDOW race AS (PARTITION BY league_id, season, round)
)
SELECT league_id, season, round, driver, team, grid_position, weighted_finish_form,
       t.team_performance, dnf_rate_last5, driver_points_before_race, driver_standings_pos,
       avg_position_gain, f.gap_to_pole, finish_position,
       CASE WHEN season <= 2023 THEN 'inner' WHEN season = 2024 THEN 'validation'
            WHEN season = 2025 THEN 'test' ELSE 'none' END AS split,
       CASE season WHEN 2022 THEN 0.2 WHEN 2023 THEN 0.5 WHEN 2024 THEN 1.0 END::DOUBLE AS weight,
       g.gap_to_pole_norm, driver_target_enc, team_target_enc, intra_season_form,
       position_gain AS target_delta
FROM build_feature_table f
JOIN team_features_point_in_time t USING (league_id, season, round, team)
JOIN among_starters g USING (league_id, season, round, driver)
JOIN target_encodings_point_in_time USING (league_id, season, round, driver)
WHERE weighted_finish_form IS NOT NULL AND t.team_performance IS NOT NULL
  AND f.gap_to_pole IS NOT NULL
