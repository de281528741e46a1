-- The stop list as a set of exact words.
SELECT DISTINCT word FROM stop_words
