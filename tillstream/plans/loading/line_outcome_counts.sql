-- uses: line_outcomes
SELECT delivery_id, file_name, count(*) AS data_lines,
       count(*) FILTER (outcome = 'invalid') AS invalid_lines,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_lines,
       count(*) FILTER (outcome = 'orphan') AS orphan_lines,
       count(*) FILTER (outcome = 'loaded') AS loaded_lines
FROM line_outcomes GROUP BY ALL
