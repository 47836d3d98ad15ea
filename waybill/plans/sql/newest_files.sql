-- uses: landing_manifest
SELECT dataset, file_name, row_count FROM landing_manifest WHERE is_newest
