-- uses: judged_pages
SELECT crawl_id, feed, page, n_usable AS n_records,
       coalesce(sum(n_usable) OVER lower_pages, 0)::BIGINT AS records_before
FROM judged_pages
WHERE page >= 0 AND (feed = 'stores' OR feed IN (SELECT category FROM categories))
WINDOW lower_pages AS (PARTITION BY crawl_id, feed ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_usable > 0 AND count(CASE WHEN label = 'ok' THEN 1 END) OVER lower_pages = page
