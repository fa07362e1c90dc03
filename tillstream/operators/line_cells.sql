-- The cells of every non-empty staged line; null where the line misuses quotes.
WITH contents AS (
  SELECT *, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS content,
         CASE WHEN file_name IN ('district.csv', 'account.csv', 'loan.csv') THEN ';' ELSE ',' END AS sep
  FROM staged_lines
), tokens AS (
  SELECT *, CASE sep WHEN ';' THEN regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
                     ELSE regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS raw
  FROM contents WHERE content <> ''
)
SELECT delivery_id, file_name, line_no, line, delivered_at,
       CASE WHEN list_aggregate(raw, 'string_agg', ';') = content AND sep = ';'
              OR list_aggregate(raw, 'string_agg', ',') = content AND sep = ','
            THEN [nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '') FOR c IN raw]
       END AS cells
FROM tokens
