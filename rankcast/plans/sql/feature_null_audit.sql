-- Missing values per column of the feature table and in total.
-- uses: build_feature_table
WITH per_column AS (
    SELECT column_name, (SELECT count(*) FROM build_feature_table) AS cells, missing
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM build_feature_table)
          ON COLUMNS(*) INTO NAME column_name VALUE missing)
), with_total AS (
    SELECT * FROM per_column
    UNION ALL
    SELECT 'total', sum(cells)::BIGINT, sum(missing)::BIGINT FROM per_column
)
SELECT *, missing / nullif(cells, 0) AS missing_share FROM with_total
