SELECT file_name, file_date, size_bytes, landed_at FROM files WHERE file_date >= DATE '2017-01-08'
