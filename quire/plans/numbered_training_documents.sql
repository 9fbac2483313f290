-- Training lines numbered from 0 in (path, line_no) order.
SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS doc_id, path, line_no, line FROM train_lines
