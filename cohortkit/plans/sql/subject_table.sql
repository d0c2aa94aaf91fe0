SELECT id, site, age_dx, eth, last_fu, last_fu_origin, fu_years FROM subjects
