SELECT *, count(*) OVER (PARTITION BY transaction_id) AS times_scored
FROM (
    SELECT transaction_id, batch_id, prediction_timestamp, {{not_nan lr_score}} AS lr_score,
        {{not_nan rf_score}} AS rf_score, {{not_nan xgb_score}} AS xgb_score
    FROM scored_txns
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY prediction_timestamp DESC,
    batch_id DESC, xgb_score DESC, rf_score DESC, lr_score DESC) = 1
