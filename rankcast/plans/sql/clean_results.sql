-- One cleaned row per starter.
-- uses: current_starts
SELECT * EXCLUDE (result_id) FROM current_starts
