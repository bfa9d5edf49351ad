-- uses: basket_contents
WITH twos AS (
    SELECT a.ticket_id, [a.product_id, b.product_id] AS members
    FROM basket_contents a JOIN basket_contents b ON a.ticket_id = b.ticket_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
), threes AS (
    SELECT s.ticket_id, list_append(s.members, product_id) AS members
    FROM twos s JOIN basket_contents c ON s.ticket_id = c.ticket_id AND s.members[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 10
), fours AS (
    SELECT s.ticket_id, list_append(s.members, product_id) AS members
    FROM threes s JOIN basket_contents c ON s.ticket_id = c.ticket_id AND s.members[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY s.members, product_id) >= 10
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
       len(members)::INT AS set_size, count(*) AS n_baskets,
       count(*) / (SELECT count(DISTINCT ticket_id) FROM basket_contents) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
