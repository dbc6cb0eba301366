-- The base features and the label in long form, nulls included.
-- uses: build_feature_table
SELECT league_id, season, round, driver, unnest(range(9)) AS position,
       unnest(['grid_position', 'weighted_finish_form', 'team_performance', 'dnf_rate_last5',
               'driver_points_before_race', 'driver_standings_pos', 'avg_position_gain',
               'gap_to_pole', 'finish_position']) AS feature,
       unnest([grid_position, weighted_finish_form, team_performance, dnf_rate_last5,
               driver_points_before_race, driver_standings_pos, avg_position_gain,
               gap_to_pole, finish_position]) AS amount
FROM build_feature_table
