-- uses: topic_reports
SELECT name AS report, count(report) AS row_count
FROM (VALUES ('monthly_trend'), ('yearly_trend'), ('trans_by_age_gender'), ('ops_totals')) names(name)
LEFT JOIN topic_reports ON report = name
GROUP BY name
