-- The saved responses, with the payload as a JSON object, or null where it isn't one.
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
    THEN try_cast(payload AS JSON) END AS doc
FROM feed_responses
