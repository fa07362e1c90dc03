-- uses: line_outcomes
SELECT client_id, district_id, gender, age, age_levels FROM bank_clients
UNION ALL
SELECT client_id, district_id, gender, age, age_levels
FROM line_outcomes WHERE table_name = 'bank_clients' AND outcome = 'loaded'
