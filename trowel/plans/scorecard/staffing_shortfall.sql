-- uses: shortfall_by_rules
SELECT * EXCLUDE (rules) FROM shortfall_by_rules WHERE rules = 'scorecard'
