WITH customers AS (SELECT sales FROM members WHERE dimension = 'customer'),
bins AS (
    SELECT range AS bin, low, high
    FROM range(1, 31), (SELECT min(sales) AS low, max(sales) AS high FROM customers)
    WHERE high > low OR (high = low AND range = 1)
)
SELECT bin, low + (high - low) * (bin - 1) / 30 AS lower_edge,
       low + (high - low) * bin / 30 AS upper_edge,
       count(sales) AS customers, coalesce(sum(sales), 0) AS sales
FROM bins
LEFT JOIN customers ON (sales - low) * 30 >= (high - low) * (bin - 1)
                   AND ((sales - low) * 30 < (high - low) * bin OR bin = 30 OR high = low)
GROUP BY bin, low, high
