SELECT id, count(*) AS n_blocks, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(DISTINCT site) AS n_sites
FROM typed WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
