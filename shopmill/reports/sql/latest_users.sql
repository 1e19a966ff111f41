SELECT doc_id, user_id, email, gender, age, country, credit_card, membership, register_date,
       last_updated
FROM {{profiles}}
