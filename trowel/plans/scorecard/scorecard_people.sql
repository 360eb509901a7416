-- uses: people_by_rules
SELECT * EXCLUDE (rules) FROM people_by_rules WHERE rules = 'scorecard'
