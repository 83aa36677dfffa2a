SELECT log_file, first_line_no, epoch, make_timestamp(epoch * 1000000) AS time
FROM records WHERE reason IS NULL
