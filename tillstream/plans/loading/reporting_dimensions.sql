SELECT 'accounts' AS table_name, account_id AS row_id, account_id, NULL::BIGINT AS client_id,
       district_id, frequency
FROM accounts
UNION ALL BY NAME
SELECT 'bank_clients' AS table_name, client_id AS row_id, client_id, district_id, gender, age, age_levels
FROM bank_clients
UNION ALL BY NAME
SELECT 'districts' AS table_name, district_id AS row_id, district_id, district_name, region_name
FROM districts
