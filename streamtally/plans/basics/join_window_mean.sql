SELECT window_start, user_name, total_score, mean_user_total FROM hour_verdicts
