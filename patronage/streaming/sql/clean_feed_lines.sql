-- with: feed_lines
SELECT * FROM feed_lines WHERE is_clean
