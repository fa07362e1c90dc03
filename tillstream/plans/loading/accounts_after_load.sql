-- uses: line_outcomes
SELECT account_id, district_id, frequency, dt FROM accounts
UNION ALL
SELECT account_id, district_id, frequency, dt
FROM line_outcomes WHERE table_name = 'accounts' AND outcome = 'loaded'
