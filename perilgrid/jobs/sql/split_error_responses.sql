-- uses: parsed_responses
SELECT response_id, source, fetched_at,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN source = 'firms'
            AND (contains(payload, 'Invalid API key') OR payload[:50] ILIKE '%invalid%')
            THEN 'feed_error'
        WHEN source <> 'firms' AND doc IS NULL THEN 'unparsable' ELSE 'accepted' END AS verdict,
    length(payload)::INTEGER AS payload_chars
FROM parsed_responses
