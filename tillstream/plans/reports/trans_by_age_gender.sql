-- uses: transactions
SELECT age_levels, gender, sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_transactions
FROM transactions JOIN accounts USING (account_id) JOIN bank_clients USING (district_id)
GROUP BY ALL
