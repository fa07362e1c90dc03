-- uses: parsed_messages
WITH objects AS (
  SELECT msg_offset, (timestamp AT TIME ZONE 'UTC')::DATE AS sent_on, document,
         count(*) OVER (PARTITION BY sent_on) AS sent
  FROM parsed_messages WHERE reason IS NULL
)
SELECT sent_on, field_name, count(*) AS message_count, min(sent) - count(*) AS absent_count,
       min(msg_offset) AS first_offset,
       field_name IN ('trans_id', 'account_id', 'date', 'type', 'operation', 'amount', 'balance',
                      'k_symbol', 'bank', 'account') AS is_declared
FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM objects)
GROUP BY sent_on, field_name
