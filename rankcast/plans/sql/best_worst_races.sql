-- Each forecaster's five best and five worst races of the test season.
-- uses: race_mae
WITH sides AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([1, -1]) AS direction
    FROM race_mae
    WHERE season = 2025
)
SELECT model, side,
       row_number() OVER (PARTITION BY model, side
                          ORDER BY direction * race_mae, league_id, round)::INT AS place,
       league_id, season, round, round_even(race_mae * 1000, 0) / 1000 AS mae
FROM sides
QUALIFY place <= 5
