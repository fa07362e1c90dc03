WITH worded AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
placed AS MATERIALIZED (
    SELECT is_item, id, row_no, len(words) AS n_words, unnest(words || ['']) AS word,
           unnest(range(len(words) + 1)) AS start
    FROM worded),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed WHERE word <> ''),
windows AS (
    SELECT id::VARCHAR AS item_id, len(ahead) AS size, ahead FROM runs WHERE is_item AND len(ahead) = least(n_words, 10)),
covered AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS place
    FROM (SELECT row_no, start, size, ahead[1:size] AS ahead FROM runs, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (size, ahead)),
hits AS (SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM covered GROUP BY row_no)
SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM placed LEFT JOIN hits USING (row_no)
WHERE NOT is_item AND start = 0
