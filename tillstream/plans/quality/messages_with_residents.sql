-- uses: messages_with_accounts
SELECT m.*, age_levels, gender, count(*) AS client_count
FROM messages_with_accounts m JOIN bank_clients USING (district_id)
GROUP BY ALL
