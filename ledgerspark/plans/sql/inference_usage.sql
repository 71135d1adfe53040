WITH latest_r AS (
  SELECT * FROM model_replies
  QUALIFY row_number() OVER (PARTITION BY file_name, prompt_version, attempt ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT prompt_version, count(*) AS calls, count(*) FILTER (WHERE error IS NOT NULL OR reply IS NULL) AS failures,
       sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens, avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM latest_r GROUP BY prompt_version
