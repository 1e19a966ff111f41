SELECT *
FROM transaction_docs
WHERE timezone('UTC', last_updated)::DATE BETWEEN '2024-05-01' AND '2024-05-07'
