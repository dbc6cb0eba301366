-- Values tried and best value per logged search, model and parameter.
-- uses: trial_scores
WITH settings AS (
    SELECT search_id, model, trial_id, score, parameter_name, if(isnan(given), NULL, given) AS setting
    FROM (SELECT *,
                 unnest(['trees', 'max_depth', 'min_leaf_rows', 'learning_rate', 'subsample'])
                     AS parameter_name,
                 unnest([trees, max_depth, min_leaf_rows, learning_rate, subsample]) AS given
          FROM trial_scores)
), tried AS (
    SELECT search_id, model, parameter_name, list_sort(list(DISTINCT setting)) AS values_tried
    FROM settings
    WHERE setting IS NOT NULL
    GROUP BY ALL
), best AS (
    SELECT * FROM settings
    WHERE score IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY search_id, model ORDER BY score, trial_id) = 1
)
SELECT search_id, model, parameter_name, values_tried, setting AS best_value,
       trial_id AS best_trial_id, score AS best_mae
FROM tried JOIN best USING (search_id, model, parameter_name)
