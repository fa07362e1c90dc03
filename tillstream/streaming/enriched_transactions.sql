-- uses: transactions
SELECT msg_offset, timestamp, trans_id, account_id, transaction_date, operation, amount,
       district_id, frequency, district_name, region_name
FROM transactions JOIN accounts USING (account_id) LEFT JOIN districts USING (district_id)
