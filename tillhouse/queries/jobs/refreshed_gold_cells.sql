-- uses: overwritten_files as landed_files, gold_cells
SELECT * FROM gold_cells
