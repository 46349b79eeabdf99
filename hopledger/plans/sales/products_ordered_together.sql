WITH baskets AS (
    SELECT contract_id, beer_id, count(*) OVER (PARTITION BY beer_id) AS holders
    FROM contract_item JOIN contract USING (contract_id)
    WHERE kind = 'delivery' AND quantity > 0
)
SELECT a.beer_id AS beer_a, b.beer_id AS beer_b, count(*) AS together_count, a.holders AS count_a, b.holders AS count_b,
       count(*) * (SELECT count(DISTINCT contract_id) FROM baskets) / (a.holders * b.holders) AS lift
FROM baskets a JOIN baskets b ON a.contract_id = b.contract_id AND a.beer_id < b.beer_id
GROUP BY a.beer_id, b.beer_id, a.holders, b.holders
HAVING count(*) >= 3
