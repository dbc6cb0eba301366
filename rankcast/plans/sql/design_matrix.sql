-- Finishers with all eight base features, their split and their recency weight.
-- uses: build_feature_table
SELECT league_id, season, round, driver, team, grid_position, weighted_finish_form, team_performance,
       dnf_rate_last5, driver_points_before_race, driver_standings_pos, avg_position_gain,
       gap_to_pole, finish_position,
       CASE WHEN season <= 2023 THEN 'inner' WHEN season = 2024 THEN 'validation'
            WHEN season = 2025 THEN 'test' ELSE 'none' END AS split,
       CASE season WHEN 2022 THEN 0.2 WHEN 2023 THEN 0.5 WHEN 2024 THEN 1.0 END::DOUBLE AS weight
FROM build_feature_table
WHERE dnf = 0 AND weighted_finish_form IS NOT NULL AND team_performance IS NOT NULL
  AND dnf_rate_last5 IS NOT NULL AND avg_position_gain IS NOT NULL AND gap_to_pole IS NOT NULL
