SELECT row_id, (row_number() OVER (ORDER BY row_id))::INTEGER AS place, trans_date_trans_time,
    category, amt, lat, long, is_fraud
FROM card_test
QUALIFY place <= 50000
