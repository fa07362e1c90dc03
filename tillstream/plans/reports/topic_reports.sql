-- uses: monthly_trend, yearly_trend, trans_by_age_gender, ops_totals
SELECT report, transaction_month, transaction_year, age_levels, gender, operation, transaction_count,
       coalesce(transaction_amount, avg_transactions, total) AS measure
FROM (SELECT 'monthly_trend' AS report, * FROM monthly_trend
      UNION ALL BY NAME SELECT 'yearly_trend' AS report, * FROM yearly_trend
      UNION ALL BY NAME SELECT 'trans_by_age_gender' AS report, * FROM trans_by_age_gender
      UNION ALL BY NAME SELECT 'ops_totals' AS report, * FROM ops_totals)
