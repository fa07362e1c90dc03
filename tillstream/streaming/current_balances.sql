-- uses: transactions
SELECT account_id, transaction_date, trans_id, balance, msg_offset,
       count(*) OVER (PARTITION BY account_id) AS message_count
FROM transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY transaction_date DESC, trans_id DESC NULLS LAST, msg_offset DESC) = 1
