-- The answers of the rules have no run.
-- uses: logged_answers, rule_answers
SELECT * FROM logged_answers UNION ALL BY NAME SELECT * FROM rule_answers
