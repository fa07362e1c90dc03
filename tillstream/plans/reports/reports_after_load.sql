-- The reports over the history, with the dimensions as they are after the load.
-- uses: history_reports, whole_delivery_rows
SELECT * FROM history_reports WHERE report <> 'trans_by_age_gender'
UNION ALL BY NAME
SELECT 'trans_by_age_gender' AS report, age_levels, gender,
       sum(amount)::DOUBLE / nullif(count(amount), 0) AS measure
FROM trans_history
JOIN (SELECT account_id, district_id FROM accounts
      UNION ALL
      SELECT account_id, district_id FROM whole_delivery_rows WHERE table_name = 'accounts') USING (account_id)
JOIN (SELECT district_id, age_levels, gender FROM bank_clients
      UNION ALL
      SELECT district_id, age_levels, gender FROM whole_delivery_rows WHERE table_name = 'bank_clients')
  USING (district_id)
GROUP BY 2, 3
