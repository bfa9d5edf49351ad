-- Each basket's distinct products, with the number of baskets that hold the product.
SELECT *, count(*) OVER (PARTITION BY product_id) AS n_holding
FROM (SELECT DISTINCT ticket_id, product_id FROM ticket_lines WHERE product_id IS NOT NULL)
