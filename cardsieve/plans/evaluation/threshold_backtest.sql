WITH votes AS MATERIALIZED (
    SELECT date_trunc('week', {{card_time trans_date_trans_time}})::DATE AS week_start, model,
        score, fraud, flagged
    FROM {{model_votes}} WHERE model <> 'rf' AND week_start IS NOT NULL
), candidates AS (
    SELECT week_start, model, unnest((SELECT list(threshold) FROM {{threshold_grid}})) AS threshold
    FROM (SELECT DISTINCT week_start, model FROM votes)
), past AS (
    SELECT c.week_start, c.model, threshold, 2 * count(*) FILTER (fraud AND score >= threshold)
        / nullif(count(*) FILTER (score >= threshold) + count(*) FILTER (fraud), 0) AS past_f1
    FROM candidates c LEFT JOIN votes v ON v.model = c.model AND v.week_start < c.week_start
    GROUP BY c.week_start, c.model, threshold
), chosen AS (
    SELECT week_start, model, coalesce(
        first(threshold ORDER BY past_f1 DESC, threshold) FILTER (past_f1 > 0), 0.5e0) AS threshold
    FROM past GROUP BY week_start, model
), outcomes AS (
    SELECT week_start, model, threshold, count(*) FILTER (fraud AND score >= threshold) AS tp,
        count(*) FILTER (NOT fraud AND score >= threshold) AS fp,
        count(*) FILTER (fraud) - tp AS fn, count(*) FILTER (fraud AND flagged) AS caught,
        count(*) FILTER (flagged) AS alerts
    FROM chosen JOIN votes USING (week_start, model)
    GROUP BY week_start, model, threshold
)
SELECT week_start, model, threshold, tp, fp, fn, {{share 2 * tp / (2 * tp + fp + fn)}} AS f1_score,
    {{share 2 * caught / (alerts + tp + fn)}} AS deployed_f1
FROM outcomes
