-- Every message with its JSON document, or the reason why it has none.
SELECT msg_offset, timestamp, value, text,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN NOT (json_valid(text) AND regexp_matches(text, '^\s*\{')) THEN 'not_json_object'
       END AS reason,
       CASE WHEN reason IS NULL THEN text END AS document
FROM (SELECT *, try(decode(value)) AS text FROM trans_messages)
