SELECT transaction_id, batch_id, actual_is_fraud, lr_prediction, rf_prediction, xgb_prediction,
    lr_correct, rf_correct, xgb_correct, agreement
FROM {{judged_scores}}
