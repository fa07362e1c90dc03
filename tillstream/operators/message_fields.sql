-- The ten fields of each accepted message as text; empty and NaN fields are null.
-- uses: parsed_messages
SELECT msg_offset, timestamp, nullif(nullif(COLUMNS(* EXCLUDE (msg_offset, timestamp)), ''), 'NaN')
FROM (SELECT msg_offset, timestamp,
             document ->> 'trans_id' AS trans_id, document ->> 'account_id' AS account_id,
             document ->> 'date' AS date, document ->> 'type' AS type,
             document ->> 'operation' AS operation, document ->> 'amount' AS amount,
             document ->> 'balance' AS balance, document ->> 'k_symbol' AS k_symbol,
             document ->> 'bank' AS bank, document ->> 'account' AS account
      FROM parsed_messages WHERE reason IS NULL)
