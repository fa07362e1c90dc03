-- uses: whole_number_reports
SELECT transaction_year, transaction_count, measure AS transaction_amount, overflowed
FROM whole_number_reports WHERE report = 'yearly_trend'
