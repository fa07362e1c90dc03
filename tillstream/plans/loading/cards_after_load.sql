-- uses: line_outcomes
SELECT card_id, disp_id, type, issued FROM cards
UNION ALL
SELECT card_id, disp_id, type, issued
FROM line_outcomes WHERE table_name = 'cards' AND outcome = 'loaded'
