-- Once all lines have arrived, the stream's report is the batch job's.
FROM top_color_by_year
