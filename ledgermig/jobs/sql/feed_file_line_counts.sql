-- Lines, blank lines and data lines of every landing file.
SELECT path, count(*) AS lines, sum(CASE WHEN line = '' THEN 1 ELSE 0 END) AS blank_lines,
       count(*) - 1 - sum(CASE WHEN line = '' THEN 1 ELSE 0 END) AS data_lines, max(line_no) AS max_line_no
FROM feed_lines GROUP BY path
