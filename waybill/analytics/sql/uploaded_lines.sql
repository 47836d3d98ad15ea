-- The unquoted fields of every line of every uploaded CSV file.
SELECT file_path,
       [[nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')] AS lines
FROM csv_files
WHERE ends_with(file_path, '.csv')
