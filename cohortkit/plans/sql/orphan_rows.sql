SELECT row_no, site, export_file FROM owned WHERE owner IS NULL
