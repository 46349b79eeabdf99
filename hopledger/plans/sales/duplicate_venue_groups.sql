WITH RECURSIVE venues AS (
    SELECT partner_id AS id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           trim(regexp_replace(lower(partner_name), ' +', ' ', 'g'), ' ') AS title,
           trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' ') AS town
    FROM partner
    WHERE kind = 'venue'
), links (here, there) AS (
    SELECT a.id, b.id FROM venues a JOIN venues b USING (digits) WHERE length(digits) >= 7
    UNION
    SELECT a.id, b.id FROM venues a JOIN venues b USING (title, town) WHERE title <> '' AND town <> ''
), reach (id, here) AS (
    SELECT id, id FROM venues
    UNION
    SELECT id, there FROM reach JOIN links USING (here)
)
SELECT id AS venue_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY id
