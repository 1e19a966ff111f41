WITH buyers AS (
    SELECT user_id,
           (DATE '2024-05-01' - timezone('UTC', max(last_updated))::DATE)::INT AS recency_days,
           count(DISTINCT short_term) AS orders,
           sum(worth)::BIGINT AS revenue_cents
    FROM {{facts}}
    WHERE bought
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
