-- uses: product_elements, page_cutoff
SELECT e.*
FROM product_elements e JOIN page_cutoff c ON (e.crawl_id, e.category, e.page) = (c.crawl_id, c.feed, c.page)
