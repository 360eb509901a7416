-- uses: period_scorecard
SELECT country, level, name, month, week_key, rank_sqme, rank_prev, rank_move FROM period_scorecard
