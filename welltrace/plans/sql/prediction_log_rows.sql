-- Log part files: path ends /batch_<digits>/part-<name>.csv, no _temporary segment.
log_files AS (
  SELECT path, modificationTime,
         CAST(regexp_extract(path, '/batch_([0-9]+)/part-[^/]*\.csv$', 1) AS BIGINT) AS batch_id,
         string_split(regexp_replace(TRY(decode(content)), '\n$', ''), chr(10)) AS lines
  FROM prediction_files
  WHERE regexp_matches(path, '/batch_([0-9]+)/part-[^/]*\.csv$')
    AND NOT regexp_matches(path, '/_temporary(/|$)')
),
-- Usable: valid UTF-8 and a header of known names only, prediction among them.
laid_out AS (
  SELECT *, string_split(lines[1], ',') AS header,
         lines IS NOT NULL
         AND len(list_filter(string_split(lines[1], ','), lambda h: NOT list_contains(
               ['timestamp_envio', 'P-TPT', 'T-TPT', 'P-MON-CKP', 'T-JUS-CKP', 'P-JUS-CKGL',
                'prediction', 'classe_real'], h))) = 0
         AND list_contains(string_split(lines[1], ','), 'prediction') AS usable
  FROM log_files
),
raw_lines AS (
  SELECT path, batch_id, header, i AS line_no, string_split(lines[i], ',') AS fields
  FROM (SELECT *, UNNEST(range(2, len(lines) + 1)) AS i FROM laid_out WHERE usable)
),
bound AS (
  SELECT path, CAST(line_no AS INTEGER) AS line_no, batch_id,
         nullif(fields[list_position(header, 'timestamp_envio')], '') AS timestamp_envio,
         TRY_CAST(nullif(fields[list_position(header, 'P-TPT')], '') AS DOUBLE) AS p_tpt,
         TRY_CAST(nullif(fields[list_position(header, 'T-TPT')], '') AS DOUBLE) AS t_tpt,
         TRY_CAST(nullif(fields[list_position(header, 'P-MON-CKP')], '') AS DOUBLE) AS p_mon_ckp,
         TRY_CAST(nullif(fields[list_position(header, 'T-JUS-CKP')], '') AS DOUBLE) AS t_jus_ckp,
         TRY_CAST(nullif(fields[list_position(header, 'P-JUS-CKGL')], '') AS DOUBLE) AS p_jus_ckgl,
         TRY_CAST(trunc(TRY_CAST(nullif(fields[list_position(header, 'prediction')], '') AS DOUBLE)) AS INTEGER) AS prediction,
         TRY_CAST(trunc(TRY_CAST(nullif(fields[list_position(header, 'classe_real')], '') AS DOUBLE)) AS INTEGER) AS classe_real
  FROM raw_lines
  WHERE len(fields) = len(header)
),
all_rows AS (
  SELECT path, line_no, batch_id, timestamp_envio,
         CASE WHEN regexp_full_match(timestamp_envio, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(timestamp_envio, 'T', ' ') AS TIMESTAMP) END AS sent_at,
         p_tpt, t_tpt, p_mon_ckp, t_jus_ckp, p_jus_ckgl, prediction, classe_real
  FROM bound
),
log_rows AS (SELECT * FROM all_rows WHERE prediction IS NOT NULL),
-- The monitoring window: the 50 newest log files, ties to the greater path.
window_files AS (
  SELECT path, batch_id, modificationTime,
         CAST(row_number() OVER (ORDER BY modificationTime DESC, path DESC) AS INTEGER) AS rank
  FROM log_files
  ORDER BY modificationTime DESC, path DESC
  LIMIT 50
),
window_rows AS (SELECT * FROM log_rows WHERE path IN (SELECT path FROM window_files)),
-- Rows of the 50 highest batch ids that have log rows.
batch_rows AS (
  SELECT * FROM log_rows
  WHERE batch_id IN (SELECT DISTINCT batch_id FROM log_rows ORDER BY batch_id DESC LIMIT 50)
),
