WITH slots AS MATERIALIZED {{scaler_statistics}},
inputs AS (
    SELECT row_id, is_fraud, feature, value, NULL AS known FROM {{numeric_card_values card_test}}
    UNION ALL
    SELECT row_id, is_fraud, c.feature, NULL, s.feature_value
    FROM {{categorical_card_values card_test}} c LEFT JOIN slots s USING (feature, feature_value)
), cells AS (
    SELECT row_id, is_fraud, slot, mean, deviation, CASE WHEN slot < 15 THEN coalesce(value, mean)
        ELSE (known IS NOT DISTINCT FROM feature_value)::DOUBLE END AS value
    FROM inputs JOIN slots USING (feature)
)
SELECT row_id, list(value ORDER BY slot) AS features,
    list(CASE WHEN deviation = 0 THEN 0 ELSE (value - mean) / deviation END ORDER BY slot)
        AS scaled_features,
    is_fraud
FROM cells
GROUP BY row_id, is_fraud
