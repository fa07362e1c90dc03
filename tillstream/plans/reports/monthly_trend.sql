-- uses: transactions
SELECT transaction_month, count(trans_id) AS transaction_count, sum(amount)::DOUBLE AS transaction_amount
FROM transactions GROUP BY ALL
