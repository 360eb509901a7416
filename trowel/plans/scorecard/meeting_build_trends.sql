-- uses: meeting_focus_lists trend_series
SELECT list_name AS block, position, name, point, period_start, masons_on_timesheet, min_masons, earnings_per_mason
FROM meeting_focus_lists JOIN trend_series USING (country, name)
WHERE list_name LIKE 'builds %' AND level = 'territory' AND series = 'week'
