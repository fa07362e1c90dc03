-- uses: merged_history, calendar
WITH sides AS (
  SELECT * FROM (SELECT false AS is_new, * FROM trans_history UNION ALL BY NAME SELECT true AS is_new, * FROM merged_history)
  LEFT JOIN calendar ON spelling = date
), figures AS (
  SELECT is_new, 'monthly_trend' AS report, month(day)::INT AS transaction_month, count(trans_id) AS ids,
         sum(amount)::DOUBLE AS measure FROM sides GROUP BY ALL
  UNION ALL BY NAME
  SELECT is_new, 'yearly_trend' AS report, year(day)::INT AS transaction_year, count(trans_id) AS ids,
         sum(amount)::DOUBLE AS measure FROM sides GROUP BY ALL
  UNION ALL BY NAME
  SELECT is_new, 'trans_by_age_gender' AS report, age_levels, gender, sum(amount)::DOUBLE / nullif(count(amount), 0) AS measure
  FROM sides JOIN accounts USING (account_id) JOIN bank_clients USING (district_id) GROUP BY ALL
  UNION ALL BY NAME
  SELECT is_new, 'ops_totals' AS report, nullif(nullif(operation, ''), 'NaN') AS operation, sum(amount)::DOUBLE AS measure
  FROM sides GROUP BY 1, 3
)
SELECT report, transaction_month, transaction_year, age_levels, gender, operation,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'kept' ELSE 'removed' END AS status,
       max(ids) FILTER (NOT is_new) AS old_count, max(ids) FILTER (is_new) AS new_count,
       max(measure) FILTER (NOT is_new) AS old_measure, max(measure) FILTER (is_new) AS new_measure
FROM figures GROUP BY 1, 2, 3, 4, 5, 6
