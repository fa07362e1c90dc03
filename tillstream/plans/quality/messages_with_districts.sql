-- uses: messages_with_accounts
SELECT * FROM messages_with_accounts LEFT JOIN districts USING (district_id)
