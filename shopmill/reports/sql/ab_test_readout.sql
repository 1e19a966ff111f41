WITH subjects AS (
    SELECT experiment, user_id, min(variant) AS variant, min(last_updated) AS shown_at
    FROM ab_test_docs
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT ab_test_docs.variant) = 1
), outcomes AS (
    SELECT *,
           EXISTS (FROM transaction_history t
                   WHERE t.user_id = s.user_id AND t.action = 'purchase'
                     AND t.last_updated >= s.shown_at
                     AND t.last_updated < s.shown_at + INTERVAL 336 HOUR) AS bought
    FROM subjects s
), variants AS (
    SELECT experiment, variant,
           count(*) AS users,
           count(*) FILTER (bought) AS buyers,
           buyers / users AS conversion_rate
    FROM outcomes
    GROUP BY experiment, variant
), compared AS (
    SELECT v.*,
           (v.buyers + c.buyers) / (v.users + c.users) AS pooled,
           (v.conversion_rate - c.conversion_rate)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / v.users + 1 / c.users)), 0) AS z_score
    FROM variants v
    LEFT JOIN variants c
      ON c.experiment = v.experiment AND c.variant = 'control' AND v.variant <> 'control'
)
SELECT * EXCLUDE (pooled) FROM compared
