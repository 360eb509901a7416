-- uses: flows_by_rules
SELECT * EXCLUDE (rules) FROM flows_by_rules WHERE rules = 'scorecard'
