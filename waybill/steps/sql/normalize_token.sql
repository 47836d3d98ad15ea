SELECT status, lower(trim(status, ' ')) AS token FROM status_landed
