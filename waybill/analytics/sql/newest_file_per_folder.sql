SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, file_path,
       try_strptime(regexp_extract(split(file_path, '/')[-1], '\d{8}_\d{6}'), '%Y%m%d_%H%M%S')
           AS file_time,
       count(*) OVER (PARTITION BY folder) AS candidates
FROM csv_files
WHERE ends_with(file_path, '.csv')
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_time DESC NULLS LAST, file_path) = 1
