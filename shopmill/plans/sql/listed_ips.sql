-- The shop's own networks, as text.
SELECT unnest(['127.0.0.1', '10.0.0.0/8', '172.16.0.0/12', '191.0.0.0/24'])
