-- Feed pages whose payload is not valid JSON.
SELECT DISTINCT category, page, fetched_at FROM feed_pages WHERE NOT json_valid(payload)
