WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, regexp_replace(line, '\r$', '') AS text
  FROM pixel_log_line),
data AS (
  SELECT file_name, line_no, line, regexp_extract_all(text, '(?:^|,)("[^"]*"|[^,]*)', 1) AS raw
  FROM lines WHERE line_no > 1 AND NOT regexp_matches(text, '^\s*$')),
f AS (
  SELECT *, list_transform(raw, lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), '')) AS f FROM data),
r AS (
  SELECT file_name, line_no, line, list_sort(list_filter([
    CASE WHEN f[1] IS NOT NULL AND coalesce(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'),
                                            try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ')) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN f[1] IS NULL THEN 'missing_timestamp' END,
    CASE WHEN f[2] IS NULL THEN 'missing_id' END,
    CASE WHEN len(raw) < 4 THEN 'short_row' END,
    CASE WHEN len(raw) > 4 THEN 'extra_fields' END,
    CASE WHEN regexp_matches(f[2], '^\s|\s$') THEN 'id_whitespace' END], lambda x: x IS NOT NULL)) AS reasons
  FROM f)
SELECT file_name, line_no, line, reasons FROM r WHERE len(reasons) > 0
