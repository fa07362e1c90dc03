-- The last usable line of each key.
-- uses: parsed_lines
SELECT * FROM parsed_lines WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_id
                           ORDER BY delivered_at DESC, delivery_id DESC, line_no DESC) = 1
