-- Integer class codes of every parsed log line, rows without a prediction included.
SELECT path, line_no, prediction, classe_real FROM all_rows
