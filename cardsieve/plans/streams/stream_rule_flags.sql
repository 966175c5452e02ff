SELECT * FROM {{stream_enriched_topic}} WHERE flagged_fraud
