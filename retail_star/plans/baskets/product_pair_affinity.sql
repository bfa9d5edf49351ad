-- uses: basket_contents
SELECT *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       n_both * (SELECT count(DISTINCT ticket_id) FROM basket_contents) / (n_a * n_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n_holding AS n_a, b.n_holding AS n_b
    FROM basket_contents a JOIN basket_contents b ON a.ticket_id = b.ticket_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE n_both >= 5
