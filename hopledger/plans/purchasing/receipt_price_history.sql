SELECT beer_id, invoice_id, invoice_date, price_usd, row_number() OVER forwards AS rank_from_first,
       row_number() OVER backwards AS rank_from_last,
       (price_usd - lag(price_usd) OVER forwards)::DECIMAL(14, 2) AS price_change_usd,
       (invoice_date - lag(invoice_date) OVER forwards)::INT AS days_since_previous
FROM (SELECT DISTINCT * FROM invoice_line)
WINDOW forwards AS (PARTITION BY beer_id ORDER BY invoice_date, invoice_id),
       backwards AS (PARTITION BY beer_id ORDER BY invoice_date DESC, invoice_id DESC)
