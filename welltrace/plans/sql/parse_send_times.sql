-- Send-time text and parsed timestamp of every log row.
SELECT path, line_no, timestamp_envio, sent_at FROM log_rows
