-- A relation of cards or card messages, with the 18 card features.
SELECT * EXCLUDE (moment, born, half_chord, category, gender, state),
    CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END AS log_transaction_amount,
    hour(moment)::DOUBLE AS transaction_hour,
    day(moment)::DOUBLE AS transaction_day,
    month(moment)::DOUBLE AS transaction_month,
    (dayofweek(moment) + 1)::DOUBLE AS transaction_day_of_week,
    CASE WHEN hour(moment) >= 22 OR hour(moment) <= 5 THEN 1e0 ELSE 0e0 END AS is_night_transaction,
    CASE WHEN dayofweek(moment) IN (0, 6) THEN 1e0 ELSE 0e0 END AS is_weekend,
    2 * 6371 * asin(sqrt(CASE WHEN half_chord > 1 THEN 1 WHEN half_chord < 0 THEN 0
        ELSE half_chord END)) AS home_to_merchant_distance,
    coalesce(date_diff('day', born, moment::DATE) / 365.25e0, 35) AS customer_age,
    CASE WHEN city_pop > -1 THEN ln(1e0 + city_pop) END AS log_city_pop,
    coalesce(category, 'misc_net') AS category,
    coalesce(gender, 'M') AS gender,
    coalesce(state, 'XX') AS state
FROM (
    SELECT *, {{finite amt}} AS transaction_amount,
        {{card_time trans_date_trans_time}} AS moment,
        CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN TRY_CAST(dob AS DATE) END AS born,
        {{finite lat}} AS cardholder_latitude, {{finite long}} AS cardholder_longitude,
        {{finite merch_lat}} AS merchant_latitude, {{finite merch_long}} AS merchant_longitude,
        pow(sin(radians(merchant_latitude % 360 - cardholder_latitude % 360) / 2), 2)
            + cos(radians(cardholder_latitude % 360)) * cos(radians(merchant_latitude % 360))
            * pow(sin(radians(merchant_longitude % 360 - cardholder_longitude % 360) / 2), 2)
            AS half_chord
    FROM @
)
