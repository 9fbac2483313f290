-- Training lines exactly as stored.
SELECT path, line_no, line AS text FROM train_lines
