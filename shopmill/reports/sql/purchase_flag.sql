SELECT user_id, bool_or(action IS NOT DISTINCT FROM 'purchase') AS bought
FROM transaction_history
GROUP BY user_id
