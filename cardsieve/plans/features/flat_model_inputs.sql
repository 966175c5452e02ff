WITH train AS MATERIALIZED {{eight_card_features card_train}},
fitted AS (
    SELECT [avg(amount), avg(hour_of_day), avg(is_night_int), avg(geo_risk_score), avg(lat),
            avg(lon)] AS means,
        [stddev_pop(amount), stddev_pop(hour_of_day), stddev_pop(is_night_int),
            stddev_pop(geo_risk_score), stddev_pop(lat), stddev_pop(lon)] AS deviations,
        list_sort(list(DISTINCT merchant_category)) AS categories,
        list_sort(list(DISTINCT amount_bucket)) AS buckets
    FROM train
)
SELECT row_id, label,
    list_transform([amount, hour_of_day, is_night_int, geo_risk_score, lat, lon],
        lambda value, i: (value - fit.means[i]) / coalesce(nullif(fit.deviations[i], 0), 1))
    || list_transform(fit.categories, lambda value: (value = merchant_category)::DOUBLE)
    || list_transform(fit.buckets, lambda value: (value = amount_bucket)::DOUBLE) AS features
FROM (SELECT *, (SELECT fitted FROM fitted) AS fit FROM {{eight_card_features card_test}})
