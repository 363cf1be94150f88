SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT item) AS distinct_rows
FROM lineitem AS item
GROUP BY ALL
HAVING count(*) > 1
