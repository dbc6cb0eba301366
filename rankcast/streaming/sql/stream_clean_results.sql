-- The cleaned results with the id that each came from.
-- uses: current_starts
SELECT * FROM current_starts
