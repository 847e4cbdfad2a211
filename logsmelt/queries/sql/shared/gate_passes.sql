-- Whether at most a quarter of `checked` is invalid.
SELECT 4 * count(*) FILTER (NOT is_valid) <= count(*) FROM checked
