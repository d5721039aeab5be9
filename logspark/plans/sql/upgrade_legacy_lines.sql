SELECT file, line_no, regexp_replace(value, '\[[^\]]+\] ', '') AS value FROM legacy_lines
