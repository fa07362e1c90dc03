-- uses: calendar
WITH frequencies AS (
  SELECT column_name, value, count(*) AS n
  FROM (SELECT COLUMNS(*)::VARCHAR FROM trans_history)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN value IS NULL THEN false
                 WHEN column_name = 'date' THEN value NOT IN (SELECT spelling FROM calendar)
                 WHEN column_name = 'type' THEN value NOT IN ('credit', 'debit')
                 WHEN column_name = 'amount' THEN try_cast(value AS DOUBLE) <= 0
                 ELSE value = '' OR value LIKE ' %' OR value LIKE '% ' END AS suspect
  FROM frequencies
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       coalesce(sum(n) FILTER (suspect), 0)::BIGINT AS suspect_count
FROM unnest(['trans_id', 'account_id', 'date', 'type', 'operation', 'amount', 'balance', 'k_symbol',
             'bank', 'account']) names(column_name)
LEFT JOIN judged USING (column_name)
GROUP BY column_name
