-- Every spelling of every compact date, with and without its leading zeros.
SELECT right(compact, width) AS spelling, day
FROM (SELECT d::DATE AS day, strftime(d, '%y%m%d') AS compact
      FROM range(DATE '1950-01-01', DATE '2050-01-01', INTERVAL 1 DAY) days(d)),
     range(1, 7) widths(width)
WHERE lpad(right(compact, width), 6, '0') = compact
