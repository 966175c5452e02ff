SELECT unnest(['lr', 'rf', 'xgb']) AS model
