-- The three categorical features of a relation of cards, one row per card and feature.
SELECT *, unnest(['category', 'gender', 'state']) AS feature,
    unnest([coalesce(category, 'misc_net'), coalesce(gender, 'M'), coalesce(state, 'XX')])
        AS feature_value
FROM @
