-- uses: judged_pages
SELECT crawl_id, feed, page, label, n_elements, n_usable FROM judged_pages
