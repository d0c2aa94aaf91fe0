SELECT site, count(*) AS n_subjects, avg(age_dx) AS mean, stddev_samp(age_dx) AS sd FROM subjects GROUP BY site
