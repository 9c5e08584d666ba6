-- Integer-list lines of length > 0.
SELECT path, "offset", value FROM number_lines WHERE length(value) > 0
