SELECT * EXCLUDE (status) FROM dump_lines_parse WHERE status = 'ok'
