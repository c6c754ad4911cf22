-- What an archive says of each page, taken straight from the pages.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(digest, 1 + i // 8 * 10, 10))::BIGINT
                     >> (35 - i % 8 * 5)) & 31),
               1
           )
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
