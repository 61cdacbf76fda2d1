WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(line, '\r$', '') AS text
  FROM pixel_log_line),
data AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(text, '(?:^|,)("[^"]*"|[^,]*)', 1),
                        lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), '')) AS f
  FROM lines WHERE line_no > 1 AND NOT regexp_matches(text, '^\s*$'))
SELECT file_name, line_no,
       coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ')) AS "timestamp",
       f[2] AS id, f[3] AS type, f[4] AS guid,
       CAST(coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS day
FROM data
