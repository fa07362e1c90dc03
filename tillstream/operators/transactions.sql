-- The accepted messages, typed.
-- uses: message_fields, calendar
SELECT msg_offset, timestamp,
       try_cast(regexp_extract(trans_id, '^ *[+-]?\d+ *$') AS BIGINT) AS trans_id,
       try_cast(regexp_extract(account_id, '^ *[+-]?\d+ *$') AS BIGINT) AS account_id,
       date, type, operation,
       try_cast(regexp_extract(amount, '^[ 0-9.eE+-]+$') AS DECIMAL(18, 2)) AS amount,
       try_cast(regexp_extract(balance, '^[ 0-9.eE+-]+$') AS DECIMAL(18, 2)) AS balance,
       k_symbol, bank, account,
       day AS transaction_date, month(day)::INT AS transaction_month, year(day)::INT AS transaction_year
FROM message_fields LEFT JOIN calendar ON spelling = date
