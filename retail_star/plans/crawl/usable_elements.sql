-- The elements of every page that precede its first malformed one.
-- uses: judged_pages
SELECT crawl_id, feed, page, fetched_at, unnest(range(n_usable))::INT AS pos, unnest(elements[:n_usable]) AS element
FROM judged_pages
WHERE n_usable > 0
