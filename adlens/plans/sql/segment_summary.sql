SELECT * FROM segment_summary
