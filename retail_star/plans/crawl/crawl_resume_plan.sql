-- uses: feed_endings, page_status
SELECT crawl_id, feed, resume_page, reason,
       coalesce(sum(n_elements) FILTER (page >= 0 AND page < resume_page), 0)::BIGINT AS n_records,
       count(*) FILTER (page > resume_page AND label = 'ok') AS stranded_pages
FROM feed_endings LEFT JOIN page_status USING (crawl_id, feed)
WHERE reason != 'no_records'
GROUP BY ALL
