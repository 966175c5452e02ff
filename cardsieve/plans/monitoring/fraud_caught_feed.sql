WITH shown AS (
    SELECT batch_id, trans_date_trans_time, transaction_id, {{not_nan amt}} AS amount, merchant,
        category AS merchant_category, actual_is_fraud, lr_prediction, rf_prediction,
        xgb_prediction, {{shown_score lr_score}} AS lr_score, {{shown_score rf_score}} AS rf_score,
        {{shown_score xgb_score}} AS xgb_score, count(*) OVER () AS total_flagged
    FROM {{newest_scores 10}} WHERE votes > 0
)
SELECT (row_number() OVER (ORDER BY batch_id DESC, trans_date_trans_time DESC, transaction_id DESC,
        amount DESC, merchant DESC, merchant_category DESC, actual_is_fraud DESC,
        lr_prediction DESC, rf_prediction DESC, xgb_prediction DESC, lr_score DESC, rf_score DESC,
        xgb_score DESC))::INTEGER AS place,
    * EXCLUDE (batch_id, trans_date_trans_time)
FROM shown
QUALIFY place <= 50
