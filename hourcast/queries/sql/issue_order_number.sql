-- uses: facts
SELECT seq, issue_time, row_number() OVER (ORDER BY issue_time NULLS FIRST, seq) AS bulletin_no
FROM facts
