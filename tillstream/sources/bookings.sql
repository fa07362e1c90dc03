-- The history with each row's day.
-- uses: calendar
SELECT trans_history.*, day FROM trans_history LEFT JOIN calendar ON spelling = date
