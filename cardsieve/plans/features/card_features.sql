SELECT row_id, transaction_amount, log_transaction_amount, transaction_hour, transaction_day,
    transaction_month, transaction_day_of_week, is_night_transaction, is_weekend,
    cardholder_latitude, cardholder_longitude, merchant_latitude, merchant_longitude,
    home_to_merchant_distance, customer_age, log_city_pop, category, gender, state, is_fraud
FROM {{with_card_features card_train}}
