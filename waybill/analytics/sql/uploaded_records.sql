-- uses: uploaded_lines
SELECT file_path, lines[1] AS header, unnest(lines[2:]) AS fields FROM uploaded_lines
