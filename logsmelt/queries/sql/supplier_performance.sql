WITH lines AS (SELECT l_suppkey, l_linestatus, try_cast(floor(l_quantity) AS INTEGER) AS quantity FROM lineitem)
SELECT l_suppkey, count(*) AS total_lines, count(*) FILTER (l_linestatus = 'F') AS finished_lines,
    ((200 * finished_lines + total_lines) // (2 * total_lines))::DOUBLE / 100 AS finished_rate,
    (sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // (2 * count(quantity))))::DOUBLE / 100 AS avg_quantity,
    list_sort(list(quantity) FILTER (quantity IS NOT NULL))[(95 * count(quantity) + 99) // 100] AS p95_quantity,
    max(quantity) AS max_quantity
FROM lines
GROUP BY 1
