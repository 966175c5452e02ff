SELECT * FROM {{stream_live_counters}} POSITIONAL JOIN (
    SELECT count(*) AS total_processed, count(*) FILTER (votes = 0) AS all_agree_legit,
        count(*) FILTER (votes = 1) AS one_model_fraud,
        count(*) FILTER (votes = 2) AS two_model_fraud,
        count(*) FILTER (votes = 3) AS all_agree_fraud,
        count(*) FILTER (votes IN (1, 2)) AS disagreement
    FROM {{newest_scores 5}}
)
