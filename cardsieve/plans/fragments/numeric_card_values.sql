-- The 15 numeric features of a relation of cards, one row per card and feature.
SELECT *, unnest(range(15)) AS slot, unnest({{numeric_feature_names}}) AS feature,
    unnest([transaction_amount, log_transaction_amount, transaction_hour, transaction_day,
        transaction_month, transaction_day_of_week, is_night_transaction, is_weekend,
        cardholder_latitude, cardholder_longitude, merchant_latitude, merchant_longitude,
        home_to_merchant_distance, customer_age, log_city_pop]) AS value
FROM {{with_card_features @}}
