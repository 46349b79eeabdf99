-- Rounding to even: a tie just above an even number of kopecks is cut, and everything else is rounded as usual.
WITH costs AS (
    SELECT beer_id, last_price_usd * 88.5 AS c,
           if(abs(c * 100) % 2 = 0.5, trunc(c, 2), round(c, 2))::DECIMAL(38, 2) AS cost_rub
    FROM beer
), wholesale AS (
    SELECT *, cost_rub * 1.3 AS w, if(abs(w * 100) % 2 = 0.5, trunc(w, 2), round(w, 2)) AS wholesale_rub,
           wholesale_rub * 1.15 AS r
    FROM costs
)
SELECT beer_id, cost_rub, wholesale_rub, if(abs(r * 100) % 2 = 0.5, trunc(r, 2), round(r, 2)) AS retail_rub
FROM wholesale
