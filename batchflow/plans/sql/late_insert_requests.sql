-- Requests received earlier than some request with a smaller id.
WITH one AS (SELECT request_id, max(received_at) AS received_at FROM user_requests GROUP BY request_id),
ahead AS (
  SELECT request_id, received_at,
         max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM one
)
SELECT request_id, received_at, (epoch_us(ahead) - epoch_us(received_at)) / 1e6 AS lateness_seconds
FROM ahead WHERE ahead > received_at
