-- uses: transactions
SELECT msg_offset, trans_id, account_id, amount, district_id, frequency
FROM transactions JOIN accounts USING (account_id)
