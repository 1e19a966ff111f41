SELECT doc_id,
       nullif(user_id, '') AS user_id,
       nullif(email, '') AS email,
       CASE WHEN gender[1] IN ('f', 'F') THEN 'F' WHEN gender <> '' THEN 'M' END AS gender,
       age,
       CASE country WHEN 'china' THEN 'China' WHEN 'vn' THEN 'Vietnam' WHEN 'Arabia' THEN 'Saudi'
                    WHEN 'america' THEN 'U.S.A' WHEN 'America' THEN 'U.S.A'
                    ELSE nullif(country, '') END AS country,
       credit_card, membership, register_date, last_updated
FROM user_docs
