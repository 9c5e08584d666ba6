-- Requests that arrived more than once.
SELECT request_id, count(*)::BIGINT AS copies, max(received_at) AS received_at
FROM user_requests GROUP BY request_id HAVING count(*) > 1
