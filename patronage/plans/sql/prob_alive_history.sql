-- with: summaries = states_before_returns
-- with: alive_chances
SELECT *, prob_alive <= 0.5 AS comeback FROM alive_chances
