-- uses: landing_manifest
SELECT file_name, file_time FROM landing_manifest WHERE dataset = 'gps'
