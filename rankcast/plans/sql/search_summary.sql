-- Best, mean and worst error per logged search and model.
-- uses: trial_scores
WITH summary AS (
    SELECT search_id, model, [min(score), avg(score), max(score)] AS errors, count(*) AS trials
    FROM trial_scores
    WHERE score IS NOT NULL
    GROUP BY search_id, model
)
SELECT search_id, model, unnest(['Best MAE', 'Mean MAE', 'Worst MAE']) AS metric,
       unnest(errors) AS cv_mae, trials
FROM summary
