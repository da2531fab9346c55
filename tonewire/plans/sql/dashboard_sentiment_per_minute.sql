SELECT time, {{three_counts}} FROM ({{timed_results}}) GROUP BY time ORDER BY time
