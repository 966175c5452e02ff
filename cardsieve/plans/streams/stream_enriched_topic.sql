WITH payments AS (
    SELECT message_id, body ->> 'transaction_id' AS transaction_id,
        body ->> 'timestamp' AS "timestamp", body ->> 'user_id' AS user_id,
        body ->> 'card_number' AS card_number, body ->> 'merchant' AS merchant,
        body ->> 'merchant_category' AS merchant_category,
        {{json_number body -> 'amount'}} AS amount, body ->> 'currency' AS currency,
        CASE WHEN json_type(place) = 'OBJECT' THEN {
            'city': place ->> 'city', 'country': place ->> 'country',
            'lat': {{json_number place -> 'lat'}}, 'lon': {{json_number place -> 'lon'}}
        } END AS location,
        CASE WHEN json_type(body -> 'is_fraud') = 'BOOLEAN' THEN (body -> 'is_fraud')::BOOLEAN END
            AS is_fraud
    FROM (SELECT *, body -> 'location' AS place FROM {{payment_objects}})
    WHERE body IS NOT NULL
)
SELECT *, {{iso_time "timestamp"}} AS event_time, hour(event_time)::INTEGER AS hour_of_day,
    hour_of_day >= 22 OR hour_of_day <= 5 AS is_night_transaction,
    {{amount_bucket amount}} AS amount_bucket, {{geo_risk location.lat}} AS geo_risk_score,
    coalesce(amount > 3000 OR merchant_category IN ('electronics', 'travel'), false)
        AS flagged_fraud
FROM payments
