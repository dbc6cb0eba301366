-- Best lap and gap to pole in the scheduled races.
-- uses: scheduled_races, session_gaps
SELECT * FROM session_gaps SEMI JOIN scheduled_races USING (league_id, season, round)
