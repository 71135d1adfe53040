SELECT file_name, prompt_version, attempt,
  arg_max(reply_id, (replied_at, reply_id)) AS reply_id, arg_max(reply, (replied_at, reply_id)) AS reply,
  arg_max(error, (replied_at, reply_id)) AS error, max(replied_at) AS replied_at, count(*) AS copies
FROM model_replies GROUP BY file_name, prompt_version, attempt
