-- The design matrix with four more features and the places-gained label.
-- uses: design_matrix, gap_to_pole_norm, target_encodings, intra_season_form
SELECT d.*, g.gap_to_pole_norm, t.driver_target_enc, t.team_target_enc, i.intra_season_form,
       d.grid_position - d.finish_position AS target_delta
FROM design_matrix d
JOIN gap_to_pole_norm g USING (league_id, season, round, driver)
JOIN target_encodings t USING (league_id, season, round, driver)
JOIN intra_season_form i USING (league_id, season, round, driver)
