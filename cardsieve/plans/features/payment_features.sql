WITH inputs AS (
    SELECT transaction_id AS id, amount, {{iso_time "timestamp"}} AS moment, location.lat,
        location.lon, merchant_category AS category, is_fraud AS label
    FROM payment_history
)
SELECT id AS transaction_id, * EXCLUDE (id) FROM {{eight_features inputs}}
