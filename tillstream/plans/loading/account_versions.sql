-- uses: parsed_lines
WITH states AS (
  SELECT account_id, district_id, frequency, dt, NULL AS valid_from FROM accounts
  UNION ALL
  SELECT account_id, district_id, frequency, dt, delivered_at
  FROM parsed_lines WHERE table_name = 'accounts' AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, delivered_at ORDER BY delivery_id DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM states
  QUALIFY (district_id, frequency, dt) IS DISTINCT FROM
          lag((district_id, frequency, dt)) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
)
SELECT account_id, (row_number() OVER in_time)::INT AS version, district_id, frequency, dt, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
