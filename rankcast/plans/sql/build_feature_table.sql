-- Cleaned results with all stored features.
-- uses: clean_results, driver_recent_form, team_performance, dnf_rate_last5, driver_standings
-- uses: weighted_finish_form, avg_position_gain, driver_vs_field, constructor_standings
-- uses: qualifying_gap_filled, teammate_delta, collect_weather
SELECT c.*, a.driver_recent_form, b.team_performance, d.dnf_rate_last5, e.driver_points_before_race,
       e.driver_standings_pos, f.weighted_finish_form, g.position_gain, g.avg_position_gain,
       h.driver_vs_field, i.team_points_before_race, i.constructor_standings_pos, j.gap_to_pole,
       k.teammate_delta, w.is_wet_race, w.air_temp
FROM clean_results c
JOIN driver_recent_form a USING (league_id, season, round, driver)
JOIN team_performance b USING (league_id, season, round, driver)
JOIN dnf_rate_last5 d USING (league_id, season, round, driver)
JOIN driver_standings e USING (league_id, season, round, driver)
JOIN weighted_finish_form f USING (league_id, season, round, driver)
JOIN avg_position_gain g USING (league_id, season, round, driver)
JOIN driver_vs_field h USING (league_id, season, round, driver)
JOIN constructor_standings i USING (league_id, season, round, driver)
JOIN qualifying_gap_filled j USING (league_id, season, round, driver)
JOIN teammate_delta k USING (league_id, season, round, driver)
LEFT JOIN collect_weather w USING (league_id, season, round)
