-- The bookings of internal transfers, with the id of the other account.
-- uses: bookings
SELECT *, try_cast(regexp_extract(account, '^ *[+-]?\d+ *$') AS BIGINT) AS other FROM bookings
WHERE bank = 'OWN' AND account_id IS NOT NULL AND amount IS NOT NULL AND other IS NOT NULL
