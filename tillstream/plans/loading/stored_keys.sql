-- The primary keys of the six stored dimension tables.
SELECT 'districts' AS table_name, district_id AS row_id FROM districts
UNION ALL SELECT 'accounts', account_id FROM accounts
UNION ALL SELECT 'bank_clients', client_id FROM bank_clients
UNION ALL SELECT 'loans', loan_id FROM loans
UNION ALL SELECT 'dispositions', disp_id FROM dispositions
UNION ALL SELECT 'cards', card_id FROM cards
