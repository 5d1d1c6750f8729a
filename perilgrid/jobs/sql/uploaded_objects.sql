-- The uploaded rows, with the value as a JSON object, or null where it isn't one.
SELECT *, CASE WHEN json_type(try_cast(raw_value AS JSON)) = 'OBJECT'
    THEN try_cast(raw_value AS JSON) END AS doc
FROM landing_uploads
