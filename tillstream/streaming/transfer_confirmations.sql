-- uses: transactions
WITH legs AS (
  SELECT *, try_cast(regexp_extract(account, '^ *[+-]?\d+ *$') AS BIGINT) AS other FROM transactions
  WHERE bank = 'OWN' AND account_id IS NOT NULL AND amount IS NOT NULL AND other IS NOT NULL
)
SELECT d.msg_offset AS debit_offset, d.timestamp AS sent_at, d.account_id AS payer_id, d.other AS payee_id,
       d.amount, min(c.msg_offset) AS credit_offset
FROM legs d LEFT JOIN legs c
  ON c.type = 'credit' AND c.account_id = d.other AND c.other = d.account_id AND c.amount = d.amount
 AND abs(epoch_us(c.timestamp) - epoch_us(d.timestamp)) <= 600000000
WHERE d.type = 'debit'
GROUP BY ALL
