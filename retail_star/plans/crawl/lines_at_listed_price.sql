-- uses: headed_lines, price_listings
SELECT ticket_id, line_no, l.product_id, l.price, crawl_id, p.price AS listed_price,
       ((l.price::DECIMAL(19,2) - p.price) * quantity)::DECIMAL(38,2) AS overcharge
FROM headed_lines l LEFT JOIN price_listings p ON l.product_id = p.product_id AND started_at <= sold_at
QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no ORDER BY started_at DESC, crawl_id DESC) = 1
