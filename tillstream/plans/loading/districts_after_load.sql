-- uses: line_outcomes
SELECT district_id, district_name, region_name FROM districts
UNION ALL
SELECT district_id, district_name, region_name
FROM line_outcomes WHERE table_name = 'districts' AND outcome = 'loaded'
