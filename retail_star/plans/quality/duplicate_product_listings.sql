-- Characters 1610 and 1603 are the Arabic yeh and kaf, 1740 and 1705 the Persian ones.
WITH named AS (
    SELECT *, trim(regexp_replace(
                  translate(product_name,
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(1610) || chr(1603),
                            'abcdefghijklmnopqrstuvwxyz' || chr(1740) || chr(1705)),
                  '[ \t\r\n\x{200C}]+', ' ', 'g'), ' ') AS match_name
    FROM products
)
SELECT product_id, product_name, min(product_id) OVER same AS master_id, count(*) OVER same AS group_size,
       min(price) OVER same AS min_price, max(price) OVER same AS max_price
FROM named
WHERE match_name != ''
WINDOW same AS (PARTITION BY match_name)
QUALIFY group_size > 1
