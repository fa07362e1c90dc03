-- uses: line_outcomes
SELECT loan_id, account_id, date, amount, duration, payments, status FROM loans
UNION ALL
SELECT loan_id, account_id, date, amount, duration, payments, status
FROM line_outcomes WHERE table_name = 'loans' AND outcome = 'loaded'
