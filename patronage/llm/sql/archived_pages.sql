WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
            AS original
    FROM pages
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM payloads
