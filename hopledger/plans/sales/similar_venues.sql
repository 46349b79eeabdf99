WITH ranges AS (
    SELECT partner_id, beer_id, count(*) OVER (PARTITION BY partner_id) AS beers
    FROM contract_item JOIN contract USING (contract_id)
    WHERE kind = 'delivery'
    GROUP BY partner_id, beer_id
    QUALIFY beers >= 4
)
SELECT a.partner_id AS venue_a, b.partner_id AS venue_b, count(*) AS shared_beers,
       count(*) / (a.beers + b.beers - count(*)) AS similarity
FROM ranges a JOIN ranges b ON a.beer_id = b.beer_id AND a.partner_id < b.partner_id
GROUP BY a.partner_id, b.partner_id, a.beers, b.beers
HAVING similarity >= 0.5
