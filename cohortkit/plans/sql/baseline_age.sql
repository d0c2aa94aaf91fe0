SELECT avg(age_dx) AS mean, stddev_samp(age_dx) AS sd FROM subjects
