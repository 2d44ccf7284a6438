-- The aggregates of every pass rate report.
count(*) AS results,
count(*) FILTER (final_status = 'Promovat') AS passed,
passed / results AS pass_rate,
avg(final_average) FILTER (final_average BETWEEN 1 AND 10) AS mean_average
