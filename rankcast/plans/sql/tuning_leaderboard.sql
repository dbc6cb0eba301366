-- Each logged search's models ordered by their best error.
-- uses: best_params_report
WITH models AS (
    SELECT search_id, model, best_mae, best_mae::VARCHAR::DECIMAL(18, 3)::VARCHAR AS mae_label,
           '[' || string_agg(parameter_name, ', ' ORDER BY parameter_name) || ']' AS tuned,
           row_number() OVER (PARTITION BY search_id ORDER BY best_mae, model)::INT AS place
    FROM best_params_report
    GROUP BY search_id, model, best_mae
)
SELECT *, place = 1 AS is_best FROM models
