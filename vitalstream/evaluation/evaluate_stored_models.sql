WITH scores AS (
    SELECT model_name, heart_disease = 1 AS is_ill,
        intercept + list_dot_product(features, [w_age, w_sex, w_chest_pain_type, w_resting_bp,
            w_cholesterol, w_fasting_bs, w_resting_ecg, w_max_hr, w_exercise_angina, w_oldpeak,
            w_st_slope]) AS model_score,
        unnest(['all', 'sex', 'clinic']) AS group_kind,
        unnest(['all', sex, coalesce(clinic, '(none)')]) AS group_value
    FROM usable_exams, linear_models
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores
    WINDOW rising AS (PARTITION BY model_name, group_kind, group_value ORDER BY model_score)
)
SELECT model_name, group_kind, group_value,
    count(*) FILTER (model_score > 0 AND is_ill) AS true_pos,
    count(*) FILTER (model_score > 0 AND NOT is_ill) AS false_pos,
    count(*) FILTER (model_score <= 0 AND is_ill) AS false_neg,
    count(*) FILTER (model_score <= 0 AND NOT is_ill) AS true_neg,
    true_pos / nullif(true_pos + false_neg, 0) AS sensitivity,
    true_neg / nullif(true_neg + false_pos, 0) AS specificity,
    (avg(mid_rank) FILTER (is_ill) - (true_pos + false_neg + 1) / 2)
        / nullif(true_neg + false_pos, 0) AS auc
FROM ranked
GROUP BY model_name, group_kind, group_value
