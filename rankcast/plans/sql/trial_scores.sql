-- Each logged trial once, with its mean fold error if it is valid.
SELECT DISTINCT *,
       CASE WHEN len(list_filter(fold_maes, lambda e: e IS NULL OR isnan(e))) = 0
            THEN list_avg(fold_maes) END AS score
FROM search_trials
