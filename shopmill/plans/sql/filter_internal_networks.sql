WITH addresses AS (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                THEN TRY_CAST(string_split(ip, '.') AS INT[]) END AS octets
    FROM transaction_docs
)
SELECT doc_id, last_updated, user_id, ip
FROM addresses
WHERE octets IS NULL OR list_max(octets) > 255
   OR NOT (octets = [127, 0, 0, 1] OR octets[1] = 10 OR octets[1:3] = [191, 0, 0]
           OR octets[1] = 172 AND octets[2] BETWEEN 16 AND 31)
