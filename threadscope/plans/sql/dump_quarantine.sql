WITH {{cleaned_dumps}}
SELECT kind, dump_file, line_no, reason, line FROM cleaned WHERE reason IS NOT NULL
