-- uses: grid_hours, station_winners
SELECT seq, coalesce(covered, 0) AS hours_covered, coalesce(won, 0) AS hours_won,
    if(won > 0, 'keep', 'archive') AS action
FROM bulletins
LEFT JOIN (SELECT seq, count(*) AS covered FROM grid_hours GROUP BY seq) USING (seq)
LEFT JOIN (SELECT seq, count(*) AS won FROM station_winners GROUP BY seq) USING (seq)
