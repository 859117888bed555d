-- uses: clock_winners
SELECT station_id, hour(hour)::INT AS hour_of_day,
    count(*) FILTER (ceiling_ft < 500) AS below_500,
    count(*) FILTER (ceiling_ft >= 500 AND ceiling_ft < 1000) AS from_500,
    count(*) FILTER (ceiling_ft >= 1000 AND ceiling_ft < 3000) AS from_1000,
    count(*) FILTER (ceiling_ft >= 3000) AS from_3000,
    count(*) FILTER (ceiling_ft IS NULL) AS no_ceiling,
    median(ceiling_ft) AS median_ceiling_ft, avg(max_cover) AS mean_max_cover
FROM clock_winners
GROUP BY station_id, hour_of_day
