SELECT app_name, count(*) AS n_records FROM csv_files JOIN export_lines USING (file_path) WHERE line_no > 1 GROUP BY ALL
