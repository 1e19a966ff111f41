WITH agents AS (
    SELECT user_agent,
           count(DISTINCT doc_id) AS documents,
           count(DISTINCT long_term) AS visitors,
           -- Words by which crawlers announce themselves.
           ['boto', 'spider', 'googlebot', 'baidspider', 'yeti', 'yahoo', 'tumbir', 'mj12bot',
            'yadex', 'bot', 'semrushbot', 'adsbot', 'facebot', 'robots'] AS tokens
    FROM transaction_docs
    GROUP BY user_agent
)
SELECT user_agent,
       len([t FOR t IN tokens IF contains(lower(user_agent), t)]) > 0 AS contains_token,
       len([t FOR t IN tokens IF contains(t, lower(user_agent))]) > 0 AS inside_token,
       documents, visitors
FROM agents
