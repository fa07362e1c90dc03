-- uses: transactions
SELECT msg_offset, date, transaction_date, transaction_month, transaction_year FROM transactions
